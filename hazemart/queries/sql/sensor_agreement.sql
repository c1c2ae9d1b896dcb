-- Each sensor against the others in its hours.
WITH levels AS (
    SELECT station_code, parameter_code, bucket_utc, sensor_id, avg(scaled) / 1e7 AS level
    FROM {{counted_readings(FROM stg_pollution_mesure)}} GROUP BY ALL
), differences AS (
    SELECT *, level - avg(level) OVER (PARTITION BY station_code, parameter_code, bucket_utc
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS difference
    FROM levels
)
SELECT station_code, parameter_code, sensor_id, count(*) AS shared_hours,
    avg(difference) AS mean_difference, avg(abs(difference)) AS mean_abs_difference
FROM differences
WHERE difference IS NOT NULL
GROUP BY ALL
