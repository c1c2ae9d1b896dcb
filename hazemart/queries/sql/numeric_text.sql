-- Expression: the text if it is a number, and otherwise null.
CASE WHEN regexp_full_match(@x, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN @x END
