-- The classes of all unrounded weather positions. Their ids are not stated, and are null.
WITH unrounded AS (
    SELECT {{exact_number(temperature)}} AS temperature_c,
        {{exact_number(humidity)}} AS humidite_relative_pct,
        {{exact_number(wind)}} AS wind_speed_10m_kmh,
        {{exact_number(rain)}} AS precipitation_mm
    FROM (SELECT DISTINCT * FROM {{weather_entries}})
    WHERE list_count([temperature, humidity, wind, rain])
        = list_count([temperature_c, humidite_relative_pct, wind_speed_10m_kmh, precipitation_mm])
)
SELECT NULL::BIGINT AS id_meteo_classe, temp_bande, humidite_bande, vent_bande, pluie_classe,
    'archive' AS source_classe, count(*) AS positions
FROM {{banded(FROM unrounded)}}
GROUP BY temp_bande, humidite_bande, vent_bande, pluie_classe
