-- The daily cycle in local time.
SELECT pays_code, parameter_code, isodow(local_time) > 5 AS is_weekend,
    hour(local_time)::INT AS local_hour, count(*) AS fact_rows, avg(valeur) AS mean_value
FROM {{local_facts}} JOIN dim_pays USING (id_pays)
GROUP BY ALL
