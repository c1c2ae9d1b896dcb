-- The station dimension after a delivery. The ids of new members are not stated, and are null.
WITH batch AS (FROM {{parse_stations}} WHERE is_active)
SELECT station.* EXCLUDE (id_pays), pays_code, false AS is_new
FROM dim_station station ANTI JOIN batch USING (station_code) LEFT JOIN dim_pays USING (id_pays)
UNION ALL BY NAME
SELECT id_station, batch.* EXCLUDE (pays_nom), id_station IS NULL AS is_new
FROM batch LEFT JOIN dim_station USING (station_code)
