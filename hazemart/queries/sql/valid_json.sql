-- Expression: the text as JSON, or null if it is not valid.
CASE WHEN json_valid(@x) THEN @x END::JSON
