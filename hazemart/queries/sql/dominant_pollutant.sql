-- The pollutants of a station-hour side by side.
SELECT station_code, date_heure_utc, count(*) AS pollutants, max(indice_aqi) AS overall_aqi,
    first(parameter_code ORDER BY indice_aqi DESC, parameter_code) AS dominant_code,
    bool_or(seuil_oms_depasse) AS any_exceeded,
    max(valeur) FILTER (parameter_code = 'co') AS value_co,
    max(valeur) FILTER (parameter_code = 'no') AS value_no,
    max(valeur) FILTER (parameter_code = 'no2') AS value_no2,
    max(valeur) FILTER (parameter_code = 'nox') AS value_nox,
    max(valeur) FILTER (parameter_code = 'o3') AS value_o3,
    max(valeur) FILTER (parameter_code = 'pm10') AS value_pm10,
    max(valeur) FILTER (parameter_code = 'pm25') AS value_pm25,
    max(valeur) FILTER (parameter_code = 'so2') AS value_so2
FROM {{series_facts}}
GROUP BY ALL
