-- Expression: whether the load divides a reading by 1000.
parameter_code = 'co' AND coalesce(regexp_matches(lower(unite), '^[uµ]g(/m3| m-3)'), false)
