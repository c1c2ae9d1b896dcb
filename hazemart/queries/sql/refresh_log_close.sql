-- The log with its newest open incremental run closed.
WITH chosen AS {{latest_running_refresh}}
FROM etl_refresh_log ANTI JOIN chosen USING (id_refresh)
UNION ALL
SELECT * REPLACE ('success' AS status, {{as_of}} AS finished_at_utc,
    (SELECT count(*) FROM fait_pollution_heure) AS pollution_rows_after,
    (SELECT count(*) FROM fait_indicateur_air_annuel) AS annual_indicator_rows_after,
    'Incremental refresh finished successfully' AS message)
FROM chosen
