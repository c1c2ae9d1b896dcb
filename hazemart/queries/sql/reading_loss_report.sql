-- The fate of every staged reading.
SELECT station_code,
    CASE WHEN date_heure_utc IS NULL OR valeur IS NULL THEN 'incomplete'
        WHEN NOT {{is_tracked(parameter_code)}} THEN 'untracked'
        WHEN station_code NOT IN (SELECT station_code FROM dim_station) THEN 'unknown_station'
        WHEN station_code NOT IN (SELECT station_code FROM dim_station WHERE is_active)
            THEN 'inactive_station'
        WHEN rain_flag IS NULL THEN 'no_weather' ELSE 'loaded' END AS outcome,
    count(*) AS row_count,
    count(DISTINCT (location_id, sensor_id, parameter_code, date_heure_utc, valeur, unite))
        AS distinct_readings
FROM (SELECT *, date_trunc('hour', date_heure_utc) AS bucket_utc FROM stg_pollution_mesure)
LEFT JOIN {{weather_hours}} USING (station_code, bucket_utc)
GROUP BY station_code, outcome
