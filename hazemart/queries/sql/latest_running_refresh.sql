-- The newest incremental run that is still open.
SELECT * FROM etl_refresh_log
WHERE refresh_type = 'incremental' AND status = 'running'
QUALIFY row_number() OVER (ORDER BY started_at_utc DESC, id_refresh DESC) = 1
