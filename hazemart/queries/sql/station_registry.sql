-- The tracked stations.
SELECT DISTINCT * EXCLUDE (fetch_id, api_result) FROM stg_pollution_json_raw
