-- Flagged hours per country and pollutant.
SELECT pays_code, pays_nom, parameter_code, count(*) AS fact_rows,
    count(*) FILTER (seuil_oms_depasse) AS exceedances,
    avg(seuil_oms_depasse::INT) AS exceedance_rate
FROM {{star}}
GROUP BY ALL
