-- Facts, staging and recent inserts in one row.
SELECT (SELECT count(*) FROM fait_pollution_heure) AS pollution_fact_rows,
    count(*) AS annual_indicator_rows,
    (SELECT count(*) FROM stg_pollution_mesure) AS staging_pollution_rows,
    (SELECT count(*) FROM stg_meteo_json_raw) AS staging_weather_rows,
    (SELECT max(inserted_at_utc) FROM fait_pollution_heure) AS latest_pollution_inserted_at_utc,
    max(inserted_at_utc) AS latest_indicator_inserted_at_utc,
    (SELECT count(*) FROM fait_pollution_heure WHERE inserted_at_utc >= '2024-12-31 02:00:00')
        AS rows_inserted_last_15_minutes
FROM fait_indicateur_air_annuel
