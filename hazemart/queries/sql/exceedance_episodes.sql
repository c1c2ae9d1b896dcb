-- Unbroken runs of flagged hours.
WITH marked AS (
    SELECT *, (date_heure_utc <= lag(date_heure_utc) OVER series + INTERVAL 1 HOUR) IS NOT TRUE
        AS opens
    FROM {{series_facts}} WHERE seuil_oms_depasse
    WINDOW series AS (PARTITION BY id_station, id_polluant ORDER BY date_heure_utc)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY id_station, id_polluant ORDER BY date_heure_utc)
        AS episode
    FROM marked
)
SELECT station_code, parameter_code, min(date_heure_utc) AS start_utc,
    max(date_heure_utc) AS end_utc, count(*) AS hours, max(valeur) AS peak_value,
    first(date_heure_utc ORDER BY valeur DESC, date_heure_utc) AS peak_utc,
    avg(valeur) AS mean_value
FROM numbered
GROUP BY station_code, parameter_code, episode
