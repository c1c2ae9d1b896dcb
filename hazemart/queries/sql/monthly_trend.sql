-- Monthly means.
SELECT year(date_heure_utc)::SMALLINT AS annee, month(date_heure_utc)::SMALLINT AS mois,
    parameter_code, count(*) AS fact_rows, avg(valeur) AS mean_value, avg(indice_aqi) AS mean_aqi
FROM fait_pollution_heure JOIN dim_polluant USING (id_polluant)
GROUP BY ALL
