-- Every entry of the weather responses' time arrays, null if it is unreadable.
SELECT station_code, {{iso_time(entry ->> '$')}} AS bucket_utc
FROM (
    SELECT station_code, unnest({{json_elements(document -> '$.hourly.time')}}) AS entry
    FROM (SELECT *, {{valid_json(api_result)}} AS document FROM stg_meteo_json_raw)
)
