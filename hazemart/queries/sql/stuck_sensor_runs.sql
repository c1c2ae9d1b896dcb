-- Runs of at least twelve equal values. Within a run, both numberings advance together.
WITH points AS (
    SELECT station_code, sensor_id, parameter_code, date_heure_utc, max(valeur) AS valeur
    FROM stg_pollution_mesure WHERE date_heure_utc IS NOT NULL AND valeur IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY station_code, sensor_id, parameter_code
            ORDER BY date_heure_utc)
        - row_number() OVER (PARTITION BY station_code, sensor_id, parameter_code, valeur
            ORDER BY date_heure_utc) AS run
    FROM points
)
SELECT station_code, sensor_id, parameter_code, min(date_heure_utc) AS start_utc,
    max(date_heure_utc) AS end_utc, count(*) AS points, valeur
FROM numbered
GROUP BY station_code, sensor_id, parameter_code, valeur, run
HAVING count(*) >= 12
