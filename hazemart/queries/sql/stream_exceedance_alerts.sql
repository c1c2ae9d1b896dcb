-- Spells of exceeding readings at most 90 minutes apart.
WITH marked AS (
    SELECT *, (date_heure_utc <= lag(date_heure_utc) OVER series + INTERVAL 90 MINUTE) IS NOT TRUE
        AS opens
    FROM stg_pollution_mesure
    WHERE date_heure_utc IS NOT NULL AND valeur > {{who_threshold(parameter_code)}}
    WINDOW series AS (PARTITION BY station_code, parameter_code ORDER BY date_heure_utc)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY station_code, parameter_code ORDER BY date_heure_utc) AS spell
    FROM marked
)
SELECT station_code, parameter_code, min(date_heure_utc) AS start_utc,
    max(date_heure_utc) AS end_utc, max(valeur) AS peak_value,
    min(received_at_utc) AS first_received_utc
FROM numbered
GROUP BY station_code, parameter_code, spell
