-- Station PM2.5 for every monitored country and year.
SELECT pays_code, pays_nom, annee, station_pm25_moyen, station_pm25_aqi_moyen,
    coalesce(facts, 0) AS station_pm25_nb_mesures, latest_inserted_at_utc
FROM (SELECT DISTINCT pays_code, pays_nom, annee FROM {{star}})
LEFT JOIN (
    SELECT pays_code, annee, avg(valeur) AS station_pm25_moyen,
        avg(indice_aqi) AS station_pm25_aqi_moyen, count(*) AS facts,
        max(inserted_at_utc) AS latest_inserted_at_utc
    FROM {{star}} WHERE parameter_code = 'pm25' GROUP BY ALL
) USING (pays_code, annee)
