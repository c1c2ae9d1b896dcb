-- Borrowed weather for hours that have none.
WITH weather AS {{weather_hours}}, lacking AS (
    SELECT station_code, bucket_utc FROM {{hourly_means}} JOIN dim_station USING (station_code)
    WHERE is_active
    EXCEPT
    SELECT station_code, bucket_utc FROM weather
), offers AS (
    SELECT lacking.*, other_code AS donor_code, distance_m, temperature_c, humidite_relative_pct,
        vitesse_vent_10m_ms, precipitation_mm
    FROM lacking
    JOIN {{station_distances}} USING (station_code)
    JOIN weather ON weather.station_code = other_code AND weather.bucket_utc = lacking.bucket_utc
    WHERE distance_m <= 10000
)
SELECT * FROM lacking LEFT JOIN offers USING (station_code, bucket_utc)
QUALIFY row_number() OVER (
    PARTITION BY station_code, bucket_utc ORDER BY distance_m, donor_code) = 1
