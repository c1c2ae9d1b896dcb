-- The first due window of each sensor.
SELECT station_code, location_id, sensor_id, parameter_code,
    strftime(from_utc, '%Y-%m-%dT%H:%M:%SZ') AS datetime_from,
    strftime(to_utc, '%Y-%m-%dT%H:%M:%SZ') AS datetime_to
FROM {{backfill_request_windows}}
WHERE window_no = 0
