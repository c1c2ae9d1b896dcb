-- Yearly means and their change.
WITH years AS (
    SELECT year(date_heure_utc)::SMALLINT AS annee, parameter_code, count(*) AS fact_rows,
        avg(valeur) AS mean_value, avg(indice_aqi) AS mean_aqi
    FROM fait_pollution_heure JOIN dim_polluant USING (id_polluant)
    GROUP BY ALL
)
SELECT years.*, years.mean_value - earlier.mean_value AS value_change
FROM years LEFT JOIN years earlier
    ON earlier.parameter_code = years.parameter_code AND earlier.annee = years.annee - 1
