-- The number of null cells in the given rows.
SELECT count(*) FILTER (is_null) FROM (SELECT unnest([*COLUMNS(*)]) AS is_null
FROM (SELECT COLUMNS(*) IS NULL FROM @x))
