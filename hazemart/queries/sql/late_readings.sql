-- Readings for hours at or behind the mark.
SELECT station_code, parameter_code, mark_utc, count(*) AS late_rows,
    count(DISTINCT bucket_utc) AS late_hours,
    count(DISTINCT bucket_utc) FILTER (id_station IS NULL) AS unstored_hours,
    floor(max(epoch_us(received_at_utc) - epoch_us(date_heure_utc)) / 1e6)::BIGINT
        AS max_delay_seconds
FROM (SELECT *, date_trunc('hour', date_heure_utc) AS bucket_utc FROM stg_pollution_mesure)
JOIN {{measurement_watermarks}} USING (station_code, parameter_code)
LEFT JOIN (
    SELECT station_code, parameter_code, date_heure_utc AS bucket_utc, id_station
    FROM {{series_facts}}
) USING (station_code, parameter_code, bucket_utc)
WHERE valeur IS NOT NULL AND bucket_utc <= mark_utc
GROUP BY ALL
