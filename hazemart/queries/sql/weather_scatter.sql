-- Daily means of level, temperature and humidity.
SELECT station_code, date_heure_utc::DATE AS date_utc, parameter_code, count(*) AS hours,
    avg(valeur) AS mean_value, avg(temperature_c) AS mean_temperature_c,
    avg(humidite_relative_pct) AS mean_humidity_pct
FROM {{series_facts}}
GROUP BY ALL
