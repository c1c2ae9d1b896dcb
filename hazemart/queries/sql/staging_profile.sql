-- Staged rows per station.
SELECT station_code, count(*) AS measurement_rows, min(date_heure_utc) AS first_measurement_utc,
    max(date_heure_utc) AS latest_measurement_utc
FROM stg_pollution_mesure
GROUP BY ALL
