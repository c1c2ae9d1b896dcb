-- The typed readings of active stations.
FROM {{response_readings}}
WHERE station_code IN (SELECT station_code FROM dim_station WHERE is_active)
