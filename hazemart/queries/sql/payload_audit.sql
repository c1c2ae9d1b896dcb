-- A verdict on every response.
WITH responses AS (
    SELECT 'location' AS source, fetch_id, station_code, api_result FROM stg_pollution_json_raw
    UNION ALL
    SELECT 'measurement', fetch_id, station_code, api_result FROM stg_sensor_measurements_raw
    UNION ALL
    SELECT 'weather', fetch_id, station_code, api_result FROM stg_meteo_json_raw
), parsed AS (
    SELECT *, {{valid_json(api_result)}} AS document,
        document -> if(source = 'weather', '$.hourly.time', '$.results') AS data
    FROM (SELECT *, count(*) AS deliveries FROM responses GROUP BY ALL)
)
SELECT source, fetch_id, station_code, deliveries, length(api_result) AS body_chars,
    len({{json_elements(data)}}) AS elements,
    CASE WHEN document IS NULL THEN 'not_json' WHEN elements IS NULL THEN 'no_array'
        WHEN elements = 0 THEN 'empty'
        WHEN source = 'measurement' AND elements >= 1000 THEN 'page_full' ELSE 'ok' END AS verdict
FROM parsed
