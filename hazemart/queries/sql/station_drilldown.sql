-- Totals by country, station, year and pollutant.
SELECT (4 - bit_count(grouping(pays_code, station_code, annee, parameter_code)))::INT AS depth,
    pays_code, station_code, annee, parameter_code, count(*) AS fact_rows,
    count(*) FILTER (seuil_oms_depasse) AS exceedances, avg(indice_aqi) AS mean_aqi,
    if(grouping(parameter_code) = 0, avg(valeur), NULL) AS mean_value
FROM {{star}}
GROUP BY ROLLUP (pays_code, station_code, annee, parameter_code)
HAVING count(*) > 0
