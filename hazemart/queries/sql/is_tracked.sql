-- Expression: whether a code is that of a tracked pollutant.
@x IN ('co', 'no', 'no2', 'nox', 'o3', 'pm10', 'pm25', 'so2')
