-- Active stations with their volume and mean score.
SELECT station_code, station_nom, ville, pays_code, latitude, longitude,
    count(indice_aqi) AS fact_rows, avg(indice_aqi) AS mean_aqi
FROM dim_station
LEFT JOIN dim_pays USING (id_pays)
LEFT JOIN fait_pollution_heure USING (id_station)
WHERE is_active
GROUP BY ALL
