-- Station-hours with several weather positions.
SELECT station_code, bucket_utc, count(*) AS positions, count(DISTINCT fetch_id) AS fetches,
    count(DISTINCT (temperature_c, humidite_relative_pct, wind_speed_10m_kmh, precipitation_mm))
        AS versions,
    min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id
FROM {{weather_positions}}
GROUP BY ALL
HAVING count(*) > 1
