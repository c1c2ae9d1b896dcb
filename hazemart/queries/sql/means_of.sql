-- The hourly means of the given readings, rounded in integers.
SELECT station_code, bucket_utc, parameter_code,
    ((sign(sum(scaled)) * ((abs(sum(scaled)) + 500 * count(*)) // (1000 * count(*))))::BIGINT
        * 0.0001)::DECIMAL(12,4) AS valeur,
    {{standard_unit(parameter_code)}} AS unite, count(*) AS readings
FROM {{counted_readings(@x)}}
GROUP BY station_code, bucket_utc, parameter_code
