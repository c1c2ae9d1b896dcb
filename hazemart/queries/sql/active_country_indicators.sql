-- Annual indicators of active countries.
SELECT pays_code, pays_nom, fact.* EXCLUDE (id_pays)
FROM fait_indicateur_air_annuel fact JOIN dim_pays USING (id_pays)
WHERE source_active_station
