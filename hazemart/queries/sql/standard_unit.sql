-- Expression: the unit in which a pollutant is stored.
CASE @x WHEN 'co' THEN 'mg/m3' WHEN 'nox' THEN 'ppb' ELSE 'ug/m3' END
