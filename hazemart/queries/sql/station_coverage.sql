-- The staged periods of each station.
SELECT station_code, coalesce(times, 0) AS pollution_rows, pollution_min_utc, pollution_max_utc,
    weather_min_utc, weather_max_utc
FROM dim_station
LEFT JOIN (
    SELECT station_code, count(DISTINCT date_heure_utc) AS times,
        min(date_heure_utc) AS pollution_min_utc, max(date_heure_utc) AS pollution_max_utc
    FROM stg_pollution_mesure GROUP BY ALL
) USING (station_code)
LEFT JOIN (
    SELECT station_code, min(bucket_utc) AS weather_min_utc, max(bucket_utc) AS weather_max_utc
    FROM {{weather_times}} GROUP BY ALL
) USING (station_code)
