-- Expression: the moment that queries take as now by default.
TIMESTAMP '2025-01-04 02:00:00'
