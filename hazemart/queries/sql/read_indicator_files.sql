-- The first four fields of each well-quoted record.
WITH split AS (
    SELECT dataset, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM indicator_csv_records
    WHERE dataset IN ('pm25', 'air_death') AND record_no <> 1 AND regexp_matches(record_text, '\S')
        AND regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), cleaned AS (
    SELECT dataset, list_transform(raw, lambda field: nullif(trim(
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field),
        ' ' || chr(9) || chr(10) || chr(13)), '')) AS fields
    FROM split
)
SELECT dataset, fields[1] AS entity, fields[2] AS code, fields[3] AS year_value,
    fields[4] AS value_text
FROM cleaned
