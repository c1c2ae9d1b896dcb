-- The given weather rows with their four bands.
SELECT *,
    CASE WHEN temperature_c < 0 THEN 'tres froid' WHEN temperature_c < 10 THEN 'froid'
        WHEN temperature_c < 20 THEN 'modere' ELSE 'chaud' END AS temp_bande,
    if(humidite_relative_pct < 40, 'sec', if(humidite_relative_pct <= 70, 'normal', 'humide'))
        AS humidite_bande,
    if(wind_speed_10m_kmh < 10, 'calme', if(wind_speed_10m_kmh <= 30, 'modere', 'fort'))
        AS vent_bande,
    CASE WHEN precipitation_mm = 0 THEN 'aucune' WHEN precipitation_mm < 2 THEN 'legere'
        WHEN precipitation_mm < 10 THEN 'moderee' ELSE 'forte' END AS pluie_classe
FROM @x
