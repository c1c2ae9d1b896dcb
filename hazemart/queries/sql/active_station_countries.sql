-- Active stations per country.
SELECT pays_code, pays_nom, count(*) AS active_station_count,
    max(datetime_last_utc) AS latest_station_measurement_utc
FROM dim_station JOIN dim_pays USING (id_pays)
WHERE is_active
GROUP BY ALL
