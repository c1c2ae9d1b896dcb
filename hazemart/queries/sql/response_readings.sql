-- The distinct typed readings in the measurement responses, of any station.
WITH elements AS (
    SELECT * EXCLUDE (api_result, document),
        unnest({{json_elements(document -> '$.results')}}) AS reading
    FROM (SELECT *, {{valid_json(api_result)}} AS document FROM stg_sensor_measurements_raw)
), texts AS (
    SELECT station_code, location_id, sensor_id, reading ->> '$.value' AS amount,
        list_filter((reading ->> ['$.parameter.name', '$.parameter']) || [parameter_code],
            lambda text: text <> '')[1] AS code,
        list_filter(reading ->> ['$.period.datetimeFrom.utc', '$.datetimeFrom.utc',
            '$.period.datetimeTo.utc', '$.datetimeTo.utc'], lambda text: text <> '')[1] AS moment,
        list_filter(reading ->> ['$.parameter.units', '$.unit'], lambda text: text <> '')[1] AS unit
    FROM elements
)
SELECT DISTINCT station_code, location_id, sensor_id, lower(code) AS parameter_code,
    {{iso_time(moment)}} AS date_heure_utc,
    try_cast({{numeric_text(amount)}} AS DECIMAL(12,4)) AS valeur,
    coalesce(unit, 'unknown')[:30] AS unite
FROM texts
WHERE {{is_tracked(parameter_code)}} AND date_heure_utc IS NOT NULL AND valeur IS NOT NULL
