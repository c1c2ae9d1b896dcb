-- The pollutant dimension after a load. The ids of new members are not stated, and are null.
SELECT id_polluant, listed.*, id_polluant IS NULL AS is_new
FROM {{pollutant_catalog}} listed LEFT JOIN dim_polluant USING (parameter_code)
UNION ALL
SELECT *, false FROM dim_polluant WHERE NOT {{is_tracked(parameter_code)}}
