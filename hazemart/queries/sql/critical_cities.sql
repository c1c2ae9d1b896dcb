-- The ten worst cities.
SELECT (row_number() OVER (ORDER BY mean_aqi DESC, pays_code, ville))::INT AS rank_no, *
FROM (
    SELECT pays_code, ville, count(DISTINCT id_station) AS stations, count(*) AS fact_rows,
        avg(indice_aqi) AS mean_aqi
    FROM fait_pollution_heure JOIN dim_station USING (id_station) JOIN dim_pays USING (id_pays)
    GROUP BY ALL
)
QUALIFY rank_no <= 10
