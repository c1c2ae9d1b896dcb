-- Annual means per station and pollutant.
SELECT pays_nom, station_code, station_nom, annee, parameter_code, parameter_nom,
    avg(valeur) AS valeur_moyenne, avg(indice_aqi) AS aqi_moyen,
    sum(seuil_oms_depasse::INT)::BIGINT AS nb_depassements,
    avg(temperature_c) AS temperature_moyenne_c, avg(humidite_relative_pct) AS humidite_moyenne_pct,
    max(inserted_at_utc) AS latest_inserted_at_utc
FROM {{star}}
GROUP BY ALL
