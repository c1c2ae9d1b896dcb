-- Hourly means with all known units converted.
WITH readings AS (
    SELECT *, replace(translate(lower(unite), 'µμ³', 'uu3'), ' m-3', '/m3') AS unit,
        CASE parameter_code WHEN 'co' THEN 28.01 WHEN 'no' THEN 30.01 WHEN 'no2' THEN 46.01
            WHEN 'nox' THEN 46.01 WHEN 'o3' THEN 48.00 WHEN 'so2' THEN 64.07 END::DOUBLE / 24.45
            AS per_ppb,
        valeur * CASE WHEN unit LIKE 'ug/m3%' THEN 1 WHEN unit LIKE 'mg/m3%' THEN 1000
            WHEN unit LIKE 'ppb%' THEN per_ppb WHEN unit LIKE 'ppm%' THEN 1000 * per_ppb END
            AS micrograms
    FROM {{counted_readings(FROM stg_pollution_mesure)}}
)
SELECT station_code, bucket_utc, parameter_code, {{standard_unit(parameter_code)}} AS unite,
    count(micrograms) AS converted, count(*) FILTER (micrograms IS NULL) AS unconvertible,
    avg(micrograms / CASE parameter_code WHEN 'co' THEN 1000 WHEN 'nox' THEN per_ppb ELSE 1 END)
        AS mean_value
FROM readings
GROUP BY station_code, bucket_utc, parameter_code
