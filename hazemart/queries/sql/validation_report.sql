-- Table sizes and null cells.
SELECT 'dim_pays' AS check_name, count(*) AS result FROM dim_pays
UNION ALL SELECT 'dim_station', count(*) FROM dim_station
UNION ALL SELECT 'fait_pollution_heure', count(*) FROM fait_pollution_heure
UNION ALL SELECT 'fait_indicateur_air_annuel', count(*) FROM fait_indicateur_air_annuel
UNION ALL SELECT 'fait_pollution_heure_null_cells', {{null_cells(FROM fait_pollution_heure)}}
UNION ALL SELECT 'fait_indicateur_air_annuel_null_cells',
    {{null_cells(FROM fait_indicateur_air_annuel)}}
UNION ALL SELECT 'stg_pollution_mesure_null_cells', {{null_cells(FROM stg_pollution_mesure)}}
