-- One clean row per station and hour. Wind is converted in whole hundredths to stay exact.
SELECT station_code, bucket_utc, temperature_c, humidite_relative_pct, wind_speed_10m_kmh,
    (sign(wind_speed_10m_kmh) * ((abs(wind_speed_10m_kmh * 1000)::BIGINT + 18) // 36) * 0.01)
        ::DECIMAL(6,2) AS vitesse_vent_10m_ms,
    precipitation_mm, precipitation_mm > 0 AS rain_flag
FROM {{weather_positions}}
QUALIFY row_number() OVER (
    PARTITION BY station_code, bucket_utc ORDER BY fetch_id DESC, place DESC) = 1
