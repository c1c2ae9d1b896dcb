-- The entries of the weather responses as text, as far as all four measure arrays reach.
WITH arrays AS (
    SELECT fetch_id, station_code,
        hourly ->> '$.time[*]' AS times,
        hourly ->> '$.temperature_2m[*]' AS temperatures,
        hourly ->> '$.relative_humidity_2m[*]' AS humidities,
        hourly ->> '$.wind_speed_10m[*]' AS winds,
        hourly ->> '$.precipitation[*]' AS rains
    FROM (SELECT *, {{valid_json(api_result)}} -> '$.hourly' AS hourly FROM stg_meteo_json_raw)
)
SELECT * FROM (
    SELECT fetch_id, station_code,
        unnest(range(least(len(temperatures), len(humidities), len(winds), len(rains)))) AS place,
        unnest(times) AS time, unnest(temperatures) AS temperature, unnest(humidities) AS humidity,
        unnest(winds) AS wind, unnest(rains) AS rain
    FROM arrays
)
WHERE place IS NOT NULL
