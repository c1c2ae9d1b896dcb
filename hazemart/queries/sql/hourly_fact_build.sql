-- The facts of the staged readings of active stations.
FROM {{facts_of(FROM stg_pollution_mesure)}}
WHERE station_code IN (SELECT station_code FROM dim_station WHERE is_active)
