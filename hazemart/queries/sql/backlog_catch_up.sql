-- Repeated refreshes, played through one by one.
WITH RECURSIVE available AS (
    SELECT station_code, parameter_code, date_heure_utc FROM {{hourly_fact_build}}
), played AS (
    SELECT station_code, parameter_code, mark_utc AS start_mark_utc, 0 AS rounds,
        0::BIGINT AS hours_loaded, mark_utc AS final_mark_utc, start_utc, stop_utc
    FROM {{due_spans(SELECT DISTINCT station_code, parameter_code FROM available)}}
    UNION ALL
    SELECT station_code, parameter_code, start_mark_utc, rounds + 1, hours_loaded + count(*),
        max(date_heure_utc), max(date_heure_utc) + INTERVAL 1 HOUR, stop_utc
    FROM played JOIN available USING (station_code, parameter_code)
    WHERE date_heure_utc BETWEEN start_utc AND least(start_utc + INTERVAL 7 DAY, stop_utc)
    GROUP BY station_code, parameter_code, start_mark_utc, rounds, hours_loaded, stop_utc
), ended AS (
    SELECT * EXCLUDE (start_utc, stop_utc) FROM played
    QUALIFY rounds = max(rounds) OVER (PARTITION BY station_code, parameter_code)
)
SELECT ended.*,
    count(*) FILTER (final_mark_utc IS NULL OR date_heure_utc > final_mark_utc) AS hours_left
FROM ended JOIN available USING (station_code, parameter_code)
GROUP BY ALL
