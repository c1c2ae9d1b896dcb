-- Means per continent and pollutant.
SELECT continent, parameter_code, count(*) AS fact_rows, avg(valeur) AS mean_value,
    avg(indice_aqi) AS mean_aqi
FROM {{star}}
GROUP BY ALL
