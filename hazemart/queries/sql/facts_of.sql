-- The hourly facts that the given readings make with the staged weather.
WITH clean_weather AS {{weather_hours}}
SELECT station_code, bucket_utc AS date_heure_utc, parameter_code, valeur, unite,
    least(greatest(round(
        valeur * coalesce(MAP {'pm25': 4, 'pm10': 2, 'no2': 1.5, 'o3': 1.2}[parameter_code], 1)
    ), 0), 500)::SMALLINT AS indice_aqi,
    (valeur > {{who_threshold(parameter_code)}}) IS TRUE AS seuil_oms_depasse,
    weather.* EXCLUDE (station_code, bucket_utc, wind_speed_10m_kmh)
FROM {{means_of(@x)}} JOIN {{banded(FROM clean_weather)}} weather USING (station_code, bucket_utc)
