-- Tracked sensors of active stations.
SELECT DISTINCT station_code, location_id, try_cast(sensor ->> '$.id' AS BIGINT) AS sensor_id,
    lower(sensor ->> '$.parameter.name') AS parameter_code
FROM (SELECT *, unnest({{json_elements(item -> '$.sensors')}}) AS sensor FROM {{location_items}})
WHERE station_code IN (SELECT station_code FROM dim_station WHERE is_active)
    AND regexp_full_match(sensor ->> '$.id', '\d+') AND sensor_id IS NOT NULL
    AND {{is_tracked(parameter_code)}}
