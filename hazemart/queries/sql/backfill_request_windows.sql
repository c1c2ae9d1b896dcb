-- All due windows of each sensor.
SELECT station_code, location_id, sensor_id, parameter_code,
    (date_diff('day', start_utc, from_utc) // 7)::INT AS window_no, from_utc,
    least(from_utc + INTERVAL 7 DAY, stop_utc) AS to_utc
FROM (
    WITH sensors AS {{sensor_catalog}}
    SELECT *, unnest(generate_series(start_utc, stop_utc, INTERVAL 7 DAY)) AS from_utc
    FROM {{due_spans(FROM sensors)}}
)
