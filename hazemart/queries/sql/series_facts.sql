-- Hourly facts with their station and pollutant.
SELECT *, year(date_heure_utc)::SMALLINT AS annee
FROM fait_pollution_heure
JOIN dim_station USING (id_station)
JOIN dim_polluant USING (id_polluant)
