-- The given series with their marks and the spans still to be loaded.
SELECT series.*, mark_utc,
    coalesce(mark_utc + INTERVAL 1 HOUR, greatest(datetime_first_utc, {{as_of}} - INTERVAL 7 DAY))
        AS start_utc,
    least({{as_of}}, datetime_last_utc) AS stop_utc
FROM @x series
JOIN dim_station USING (station_code)
LEFT JOIN {{measurement_watermarks}} USING (station_code, parameter_code)
