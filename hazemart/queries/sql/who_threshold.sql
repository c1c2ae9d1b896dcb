-- Expression: a pollutant's threshold, or null.
CASE @x WHEN 'pm25' THEN 15 WHEN 'pm10' THEN 45 WHEN 'no2' THEN 25 WHEN 'o3' THEN 100 END
