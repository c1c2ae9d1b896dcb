-- The usable weather positions, before one is chosen per station and hour.
SELECT * FROM (
    SELECT fetch_id, place, station_code, {{iso_time(time)}} AS bucket_utc,
        try_cast({{numeric_text(temperature)}} AS DECIMAL(6,2)) AS temperature_c,
        try_cast({{numeric_text(humidity)}} AS DECIMAL(6,2)) AS humidite_relative_pct,
        try_cast({{numeric_text(wind)}} AS DECIMAL(6,2)) AS wind_speed_10m_kmh,
        try_cast({{numeric_text(coalesce(nullif(rain, ''), '0'))}} AS DECIMAL(6,2))
            AS precipitation_mm
    FROM {{weather_entries}}
)
WHERE COLUMNS(*) IS NOT NULL
