-- Measured PM2.5 against published exposure.
SELECT measured.* EXCLUDE (latest_inserted_at_utc), indicator_valeur AS country_pm25_exposure,
    station_pm25_moyen - indicator_valeur::DOUBLE AS ecart_station_vs_pays_pm25,
    latest_inserted_at_utc
FROM {{country_year_pm25}} measured
JOIN dim_pays USING (pays_code)
JOIN fait_indicateur_air_annuel USING (id_pays, annee)
WHERE indicator_code = 'PM25_EXPOSURE' AND station_pm25_nb_mesures > 0
