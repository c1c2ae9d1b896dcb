-- The log with a newly opened run.
FROM etl_refresh_log
UNION ALL
SELECT coalesce(max(id_refresh), 0) + 1, 'incremental', 'running', {{as_of}}, NULL,
    (SELECT count(*) FROM fait_pollution_heure), NULL,
    (SELECT count(*) FROM fait_indicateur_air_annuel), NULL, 'Incremental refresh started'
FROM etl_refresh_log
