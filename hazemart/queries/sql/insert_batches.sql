-- Facts per insert time.
SELECT inserted_at_utc, count(*) AS fact_rows, count(DISTINCT id_station) AS stations,
    min(date_heure_utc) AS first_hour_utc, max(date_heure_utc) AS last_hour_utc
FROM fait_pollution_heure
GROUP BY ALL
