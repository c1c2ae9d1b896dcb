-- The five latest runs.
SELECT * EXCLUDE (recency) FROM {{refresh_status}} WHERE recency <= 5
