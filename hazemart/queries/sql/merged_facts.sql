-- The stored hourly fact, with codes for ids, after the given facts are merged in.
WITH versions AS (
    SELECT *, {{as_of}} AS inserted_at_utc, 1 AS version FROM @x
    UNION ALL BY NAME
    SELECT station_code, parameter_code, fact.* EXCLUDE (id_station, id_polluant, id_meteo_classe),
        temp_bande, humidite_bande, vent_bande, pluie_classe, 0 AS version
    FROM fait_pollution_heure fact
    JOIN dim_station USING (id_station)
    JOIN dim_polluant USING (id_polluant)
    LEFT JOIN dim_meteo_classe USING (id_meteo_classe)
)
SELECT * EXCLUDE (version) REPLACE (arg_min(inserted_at_utc, version) OVER same AS inserted_at_utc)
FROM versions
WINDOW same AS (PARTITION BY station_code, date_heure_utc, parameter_code)
QUALIFY version = max(version) OVER same AND temp_bande IS NOT NULL
