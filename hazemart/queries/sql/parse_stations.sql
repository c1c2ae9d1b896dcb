-- The best valid item of each station.
WITH texts AS (
    SELECT *, item ->> '$.coordinates.latitude' AS north, item ->> '$.coordinates.longitude' AS east
    FROM {{location_items}}
), typed AS (
    SELECT station_code, location_id, pays_code, pays_nom,
        coalesce(nullif(item ->> '$.name', ''), station_code) AS station_nom,
        list_filter([item ->> '$.locality', item ->> '$.city', city, 'Unknown'],
            lambda name: name <> '')[1] AS ville,
        try_cast({{numeric_text(if(north = '', item ->> '$.latitude', north))}} AS DECIMAL(9,6))
            AS latitude,
        try_cast({{numeric_text(if(east = '', item ->> '$.longitude', east))}} AS DECIMAL(9,6))
            AS longitude,
        coalesce(nullif(item ->> '$.locationType', ''), 'monitor')[:30] AS type_zone,
        coalesce(nullif(item ->> '$.timezone', ''), 'UTC')[:50] AS timezone_name,
        {{iso_time(item ->> '$.datetimeFirst.utc')}} AS datetime_first_utc,
        {{iso_time(item ->> '$.datetimeLast.utc')}} AS datetime_last_utc,
        (regexp_full_match(item ->> '$.id', '\d+')
            AND try_cast(item ->> '$.id' AS BIGINT) = location_id) IS TRUE AS is_requested,
        fetch_id, place
    FROM texts
    WHERE regexp_full_match(pays_code, '[A-Z]{3}')
)
SELECT * EXCLUDE (is_requested, fetch_id, place),
    datetime_last_utc >= {{as_of}}::DATE - 180 AS is_active
FROM typed
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_code ORDER BY is_requested DESC, fetch_id DESC, place) = 1
