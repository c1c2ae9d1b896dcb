-- The log after one refresh.
WITH sizes AS (
    SELECT (SELECT count(*) FROM fait_pollution_heure) AS hourly,
        (SELECT count(*) FROM {{delivered_facts}}
            ANTI JOIN {{series_facts}} USING (station_code, date_heure_utc, parameter_code)
        ) AS new_hourly,
        (SELECT count(*) FROM fait_indicateur_air_annuel) AS annual,
        (SELECT count(*) FROM {{valid_indicators}}
            JOIN (FROM {{merged_countries}} WHERE source_active_station) USING (pays_code)
            ANTI JOIN fait_indicateur_air_annuel USING (id_pays, annee, indicator_code)
        ) AS new_annual
)
SELECT * EXCLUDE (recency) FROM {{refresh_status}}
UNION ALL
SELECT (SELECT coalesce(max(id_refresh), 0) + 1 FROM etl_refresh_log), 'incremental', 'success',
    {{as_of}}, {{as_of}}, hourly, hourly + new_hourly, new_hourly,
    annual, annual + new_annual, new_annual, 'Incremental refresh finished successfully'
FROM sizes
