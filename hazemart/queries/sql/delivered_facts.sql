-- The facts of the measurement responses, for the stations that are active after a refresh.
WITH landed AS {{response_readings}}
FROM {{facts_of(FROM landed)}}
WHERE station_code IN (SELECT station_code FROM {{merged_stations}} WHERE is_active)
