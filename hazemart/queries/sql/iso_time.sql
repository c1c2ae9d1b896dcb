-- Expression: ISO 8601 text as a UTC timestamp, or null.
CASE WHEN regexp_full_match(
    @x, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?')
THEN try_cast(regexp_extract(@x, '^.{10}([T ][0-9:.]+)?') AS TIMESTAMP) - to_minutes(
    coalesce(try_cast(regexp_extract(@x, '^.{16}.*([+-]\d\d)', 1) AS INT), 0) * 60
    + coalesce(try_cast(regexp_replace(@x, '^.{16}.*([+-])\d\d:?(\d\d)$', '\1\2') AS INT), 0))
END
