-- Station and country flags after silent stations are switched off.
WITH stations AS (
    SELECT *, is_active AND datetime_last_utc >= {{as_of}}::DATE - 180 AS stays FROM dim_station
)
SELECT station_code, pays_code, is_active AS was_active, stays AS is_active,
    ({{as_of}}::DATE - datetime_last_utc::DATE)::INT AS days_silent,
    if(pays_code IS NULL, NULL,
        source_active_station AND bool_or(stays) OVER (PARTITION BY id_pays)) AS country_active
FROM stations LEFT JOIN dim_pays USING (id_pays)
