-- Each distinct reading with the weather of its hour.
SELECT reading.* EXCLUDE (bucket_utc, scaled), rain_flag IS NOT NULL AS has_weather, temperature_c,
    humidite_relative_pct, vitesse_vent_10m_ms, precipitation_mm, rain_flag
FROM {{counted_readings(FROM stg_pollution_mesure)}} reading
LEFT JOIN {{weather_hours}} USING (station_code, bucket_utc)
