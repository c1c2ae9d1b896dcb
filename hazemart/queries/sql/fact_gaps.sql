-- Neighbouring facts more than an hour apart.
SELECT * EXCLUDE (hours), ceil(hours)::BIGINT - 1 AS missing_hours, hours > 169 AS exceeds_window
FROM (
    SELECT station_code, parameter_code,
        lag(date_heure_utc) OVER (PARTITION BY id_station, id_polluant ORDER BY date_heure_utc)
            AS last_before_utc,
        date_heure_utc AS first_after_utc,
        (epoch_us(first_after_utc) - epoch_us(last_before_utc)) / 3600e6 AS hours
    FROM {{series_facts}}
)
WHERE hours > 1
