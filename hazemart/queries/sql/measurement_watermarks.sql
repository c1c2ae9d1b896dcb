-- The latest loaded hour of each series.
SELECT station_code, parameter_code, max(date_heure_utc) AS mark_utc
FROM {{series_facts}}
GROUP BY ALL
