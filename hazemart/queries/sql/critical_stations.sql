-- The ten worst stations.
SELECT (row_number() OVER (ORDER BY mean_aqi DESC, station_code))::INT AS rank_no, *
FROM (
    SELECT station_code, station_nom, pays_code, count(*) AS fact_rows, avg(indice_aqi) AS mean_aqi
    FROM fait_pollution_heure JOIN dim_station USING (id_station) JOIN dim_pays USING (id_pays)
    GROUP BY ALL
)
QUALIFY rank_no <= 10
