-- Flagged hours per season and pollutant.
SELECT {{season(date_heure_utc)}} AS saison, parameter_code, count(*) AS fact_rows,
    count(*) FILTER (seuil_oms_depasse) AS exceedances,
    avg(seuil_oms_depasse::INT) AS exceedance_rate
FROM fait_pollution_heure JOIN dim_polluant USING (id_polluant)
GROUP BY ALL
