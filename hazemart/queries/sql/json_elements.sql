-- Expression: the elements of a JSON array, or null for anything else.
CASE WHEN json_type(@x) = 'ARRAY' THEN json_extract(@x, '$[*]') END
