-- The detail rows of the default selection.
SELECT continent, pays_code, pays_nom, ville, station_code, station_nom, date_heure_utc, annee,
    parameter_code, valeur, unite, indice_aqi, seuil_oms_depasse, temperature_c,
    humidite_relative_pct, inserted_at_utc
FROM {{star}}
WHERE continent IN ('Asia', 'Europe') AND annee IN (2023, 2024) AND parameter_code = 'pm25'
