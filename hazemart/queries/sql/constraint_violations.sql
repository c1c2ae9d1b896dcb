-- Rows that break each rule, per table.
UNPIVOT (
    SELECT 'dim_station' AS table_name,
        count(*) - (SELECT count(*) FROM dim_station WHERE COLUMNS(*) IS NOT NULL) AS not_null,
        count(*) FILTER (length(station_code) > 50 OR length(station_nom) > 150
            OR length(ville) > 100 OR length(type_zone) > 30 OR length(timezone_name) > 50)
            AS length,
        count(*) - count(DISTINCT [location_id]) AS "unique",
        count(*) FILTER (id_pays NOT IN (SELECT id_pays FROM dim_pays)) AS foreign_key
    FROM dim_station
    UNION ALL
    SELECT 'fait_pollution_heure',
        count(*) - (SELECT count(*) FROM fait_pollution_heure WHERE COLUMNS(*) IS NOT NULL),
        count(*) FILTER (length(unite) > 30),
        count(*) - count(DISTINCT (id_station, date_heure_utc, id_polluant)),
        count(*) FILTER (id_station NOT IN (SELECT id_station FROM dim_station)
            OR id_polluant NOT IN (SELECT id_polluant FROM dim_polluant)
            OR id_meteo_classe NOT IN (SELECT id_meteo_classe FROM dim_meteo_classe))
    FROM fait_pollution_heure
    UNION ALL
    SELECT 'fait_indicateur_air_annuel',
        count(*) - (SELECT count(*) FROM fait_indicateur_air_annuel WHERE COLUMNS(*) IS NOT NULL),
        count(*) FILTER (length(indicator_code) > 50 OR length(indicator_nom) > 180
            OR length(unite) > 80 OR length(source_fichier) > 120),
        count(*) - count(DISTINCT (id_pays, annee, indicator_code)),
        count(*) FILTER (id_pays NOT IN (SELECT id_pays FROM dim_pays))
    FROM fait_indicateur_air_annuel
    UNION ALL
    SELECT 'stg_pollution_mesure',
        count(*) - (SELECT count(*) FROM stg_pollution_mesure WHERE COLUMNS(*) IS NOT NULL),
        count(*) FILTER (length(station_code) > 50 OR length(parameter_code) > 50
            OR length(unite) > 30),
        count(*) - count(DISTINCT (
            station_code, location_id, sensor_id, parameter_code, date_heure_utc, valeur, unite)),
        count(*) FILTER (station_code NOT IN (SELECT station_code FROM dim_station))
    FROM stg_pollution_mesure
) ON not_null, length, "unique", foreign_key INTO NAME rule VALUE violations
