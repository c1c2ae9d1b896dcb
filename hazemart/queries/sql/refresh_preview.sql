-- The rows that a refresh would insert or update. Ids differ exactly if their natural keys do.
WITH countries AS {{merged_countries}}, versions AS (
    SELECT 'dim_pays' AS table_name, pays_code AS owner_code, NULL AS series_code,
        NULL::TIMESTAMP AS period_utc, is_new, NULL AS old_value, NULL AS new_value,
        to_json(old) AS old_row, to_json(new) AS new_row
    FROM countries new LEFT JOIN dim_pays old USING (pays_code)
    UNION ALL
    SELECT 'dim_station', station_code, NULL, NULL, is_new, NULL, NULL, to_json(old), to_json(new)
    FROM (SELECT *, pays_code AS id_pays FROM {{merged_stations}}) new
    LEFT JOIN (
        SELECT dim_station.* REPLACE (pays_code AS id_pays)
        FROM dim_station LEFT JOIN dim_pays USING (id_pays)
    ) old USING (station_code)
    UNION ALL
    SELECT 'fait_pollution_heure', station_code, parameter_code, date_heure_utc, old.valeur IS NULL,
        old.valeur, new.valeur, to_json(old), to_json(new)
    FROM (
        SELECT batch.*, id_station, id_polluant, id_meteo_classe
        FROM {{delivered_facts}} batch
        LEFT JOIN dim_station USING (station_code)
        LEFT JOIN dim_polluant USING (parameter_code)
        LEFT JOIN (FROM dim_meteo_classe WHERE source_classe = 'archive')
            USING (temp_bande, humidite_bande, vent_bande, pluie_classe)
    ) new LEFT JOIN fait_pollution_heure old USING (id_station, id_polluant, date_heure_utc)
    UNION ALL
    SELECT 'fait_indicateur_air_annuel', pays_code, indicator_code, make_date(annee, 1, 1),
        old.indicator_valeur IS NULL, old.indicator_valeur, new.indicator_valeur,
        to_json(old), to_json(new)
    FROM (FROM {{valid_indicators}} JOIN countries USING (pays_code) WHERE source_active_station) new
    LEFT JOIN fait_indicateur_air_annuel old USING (id_pays, annee, indicator_code)
)
SELECT table_name, owner_code, series_code, period_utc, if(is_new, 'insert', 'update') AS change,
    if(is_new, NULL, array_to_string([
        name FOR name IN list_sort(json_keys(old_row))
        IF name <> 'inserted_at_utc' AND (old_row ->> name) IS DISTINCT FROM (new_row ->> name)
    ], ',')) AS changed_columns,
    old_value::DECIMAL(14,6) AS old_value, new_value::DECIMAL(14,6) AS new_value
FROM versions
WHERE is_new OR changed_columns <> ''
