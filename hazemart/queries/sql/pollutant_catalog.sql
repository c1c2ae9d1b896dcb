-- The tracked pollutants.
SELECT *, {{standard_unit(parameter_code)}} AS unite_standard
FROM (VALUES
    ('co', 'Carbon monoxide'), ('no', 'Nitric oxide'), ('no2', 'Nitrogen dioxide'),
    ('nox', 'Nitrogen oxides'), ('o3', 'Ozone'), ('pm10', 'Particulate matter 10'),
    ('pm25', 'Particulate matter 2.5'), ('so2', 'Sulfur dioxide')
) names(parameter_code, parameter_nom)
