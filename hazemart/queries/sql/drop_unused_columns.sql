-- The profiles of the five slim tables.
WITH readings AS (SELECT * EXCLUDE (location_id, sensor_id) FROM stg_pollution_mesure),
stations AS (SELECT * EXCLUDE (location_id, type_zone, timezone_name) FROM dim_station)
SELECT 'stg_pollution_json_raw' AS table_name, *
FROM {{column_profile(FROM stg_pollution_json_raw)}}
UNION ALL SELECT 'stg_pollution_mesure', * FROM {{column_profile(FROM readings)}}
UNION ALL SELECT 'dim_station', * FROM {{column_profile(FROM stations)}}
UNION ALL SELECT 'fait_pollution_heure', * FROM {{column_profile(FROM fait_pollution_heure)}}
UNION ALL
SELECT 'fait_indicateur_air_annuel', * FROM {{column_profile(FROM fait_indicateur_air_annuel)}}
