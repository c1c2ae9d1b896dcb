-- Each complete, tracked one of the given readings, with its converted value in ten-millionths.
SELECT *, date_trunc('hour', date_heure_utc) AS bucket_utc,
    (valeur * 10000)::HUGEINT * if({{is_converted}}, 1, 1000) AS scaled
FROM (
    SELECT DISTINCT station_code, location_id, sensor_id, parameter_code, date_heure_utc, valeur,
        unite
    FROM @x
)
WHERE date_heure_utc IS NOT NULL AND valeur IS NOT NULL AND {{is_tracked(parameter_code)}}
