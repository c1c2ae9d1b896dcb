-- Units per pollutant, and what the load does with them.
SELECT parameter_code, unite, {{standard_unit(parameter_code)}} AS unite_standard,
    CASE WHEN unite = unite_standard THEN 'standard' WHEN {{is_converted}} THEN 'converted'
        ELSE 'relabelled' END AS treatment,
    count(*) AS row_count, count(DISTINCT sensor_id) AS sensors, min(valeur) AS min_value,
    max(valeur) AS max_value, avg(valeur) AS mean_value
FROM (SELECT * REPLACE (coalesce(unite, 'unknown') AS unite) FROM stg_pollution_mesure)
WHERE valeur IS NOT NULL AND {{is_tracked(parameter_code)}}
GROUP BY parameter_code, unite
