-- The items of the location responses, with their places.
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
FROM (
    SELECT * EXCLUDE (api_result, document),
        coalesce({{json_elements(document -> '$.results')}}, [document]) AS items
    FROM (SELECT *, {{valid_json(api_result)}} AS document FROM stg_pollution_json_raw)
)
