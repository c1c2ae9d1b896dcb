-- Totals by continent, city, year and pollutant.
SELECT (4 - bit_count(grouping(continent, ville, annee, parameter_code)))::INT AS depth,
    continent, pays_code, ville, annee, parameter_code, count(*) AS fact_rows,
    count(*) FILTER (seuil_oms_depasse) AS exceedances, avg(indice_aqi) AS mean_aqi,
    if(grouping(parameter_code) = 0, avg(valeur), NULL) AS mean_value
FROM {{star}}
GROUP BY ROLLUP (continent, (pays_code, ville), annee, parameter_code)
HAVING count(*) > 0
