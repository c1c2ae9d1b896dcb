-- The run log with rows added and recency.
SELECT id_refresh, refresh_type, status, started_at_utc, finished_at_utc,
    pollution_rows_before, pollution_rows_after,
    pollution_rows_after - pollution_rows_before AS pollution_rows_added,
    annual_indicator_rows_before, annual_indicator_rows_after,
    annual_indicator_rows_after - annual_indicator_rows_before AS annual_indicator_rows_added,
    message, row_number() OVER (ORDER BY started_at_utc DESC, id_refresh DESC) AS recency
FROM etl_refresh_log
