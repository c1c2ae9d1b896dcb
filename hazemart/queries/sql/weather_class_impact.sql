-- Levels per pollutant and kind of weather.
SELECT parameter_code, temp_bande, humidite_bande, vent_bande, pluie_classe, count(*) AS fact_rows,
    avg(valeur) AS mean_value, avg(indice_aqi) AS mean_aqi,
    avg(seuil_oms_depasse::INT) AS exceedance_rate,
    avg(valeur) / nullif(any_value(overall), 0) AS relative_level
FROM (
    SELECT *, avg(valeur) OVER (PARTITION BY parameter_code) AS overall
    FROM fait_pollution_heure
    JOIN dim_polluant USING (id_polluant)
    JOIN dim_meteo_classe USING (id_meteo_classe)
)
GROUP BY ALL
