-- Each sensor's totals and latest complete reading.
SELECT station_code, sensor_id, parameter_code, count(*) AS rows_received,
    max(received_at_utc) AS last_received_utc,
    max(date_heure_utc) FILTER (valeur IS NOT NULL) AS latest_utc,
    last(valeur ORDER BY date_heure_utc, received_at_utc, valeur)
        FILTER (date_heure_utc IS NOT NULL AND valeur IS NOT NULL) AS latest_value,
    (latest_utc >= {{as_of}} - INTERVAL 24 HOUR) IS NOT TRUE AS is_silent
FROM stg_pollution_mesure
GROUP BY station_code, sensor_id, parameter_code
