-- The last staged weather date of each station.
SELECT station_code,
    max(try_cast(end_date AS DATE)) FILTER (regexp_full_match(end_date, '\d{4}-\d\d-\d\d'))
        AS last_end_date
FROM stg_meteo_json_raw
GROUP BY ALL
