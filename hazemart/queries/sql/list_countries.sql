-- The countries.
SELECT * EXCLUDE (id_pays) FROM dim_pays ORDER BY pays_code
