-- Trailing means, by joining each fact to those in its span.
WITH facts AS (SELECT *, if(parameter_code = 'o3', 8, 24) AS span_hours FROM {{series_facts}})
SELECT f.station_code, f.date_heure_utc, f.parameter_code, f.span_hours,
    count(*) AS hours_present, avg(earlier.valeur) AS rolling_mean
FROM facts f JOIN facts earlier USING (id_station, id_polluant)
WHERE earlier.date_heure_utc <= f.date_heure_utc
    AND earlier.date_heure_utc > f.date_heure_utc - to_hours(f.span_hours)
GROUP BY ALL
