-- The weather dates still due.
SELECT station_code, latitude, longitude, first_day::TEXT AS start_date, last_day::TEXT AS end_date
FROM (
    SELECT *, {{as_of}}::DATE AS today,
        coalesce(last_end_date + 1, greatest(datetime_first_utc::DATE, DATE '2016-01-01'))
            AS first_day,
        least(today - 2, datetime_last_utc::DATE) AS last_day
    FROM dim_station LEFT JOIN {{weather_watermarks}} USING (station_code)
)
WHERE is_active AND datetime_last_utc::DATE >= today - 180 AND datetime_first_utc::DATE <= today - 2
    AND first_day <= last_day
