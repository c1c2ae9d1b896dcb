-- The columns of the given rows, with their places and filled cells.
SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no,
    unnest(counts) AS filled_cells
FROM (
    SELECT json_keys(to_json(totals)) AS names, [*COLUMNS(*)] AS counts
    FROM (SELECT count(COLUMNS(*)) FROM @x) totals
)
