-- The weather classes after a load. The ids of new members are not stated, and are null.
WITH clean_weather AS {{weather_hours}}
SELECT id_meteo_classe, temp_bande, humidite_bande, vent_bande, pluie_classe, source_classe,
    id_meteo_classe IS NULL AS is_new, coalesce(hours, 0) AS hours
FROM dim_meteo_classe NATURAL FULL JOIN (
    SELECT temp_bande, humidite_bande, vent_bande, pluie_classe, 'archive' AS source_classe,
        count(*) AS hours
    FROM {{banded(FROM clean_weather)}} GROUP BY ALL
)
