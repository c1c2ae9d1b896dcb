-- The annual station view of a warehouse built from the landed data alone.
WITH landed AS {{response_readings}}
SELECT pays_nom, station_code, station_nom, year(date_heure_utc)::SMALLINT AS annee, parameter_code,
    parameter_nom, avg(valeur) AS valeur_moyenne, avg(indice_aqi) AS aqi_moyen,
    sum(seuil_oms_depasse::INT)::BIGINT AS nb_depassements,
    avg(temperature_c) AS temperature_moyenne_c, avg(humidite_relative_pct) AS humidite_moyenne_pct,
    {{as_of}} AS latest_inserted_at_utc
FROM {{facts_of(FROM landed)}}
JOIN (
    SELECT station_code, station_nom, min(pays_nom) OVER (PARTITION BY pays_code) AS pays_nom
    FROM {{parse_stations}} WHERE is_active
) USING (station_code)
JOIN {{pollutant_catalog}} USING (parameter_code)
GROUP BY ALL
