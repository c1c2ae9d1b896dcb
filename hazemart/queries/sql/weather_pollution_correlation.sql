-- Correlations of level with weather per series.
SELECT station_code, parameter_code, count(*) AS fact_rows,
    nullif(corr(valeur, temperature_c), 'NaN') AS corr_temperature,
    nullif(corr(valeur, humidite_relative_pct), 'NaN') AS corr_humidity,
    nullif(corr(valeur, vitesse_vent_10m_ms), 'NaN') AS corr_wind,
    nullif(corr(valeur, precipitation_mm), 'NaN') AS corr_rain
FROM {{series_facts}}
GROUP BY ALL
