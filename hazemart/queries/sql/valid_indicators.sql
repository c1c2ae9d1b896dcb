-- The undisputed valid values of the CSV records, labelled, for any country.
SELECT code AS pays_code, year_value::SMALLINT AS annee, indicator_code, indicator_nom,
    min(amount) AS indicator_valeur, unite, source_fichier
FROM (
    SELECT *, try_cast(value_text AS DECIMAL(14,6)) AS amount FROM {{read_indicator_files}}
    WHERE regexp_full_match(code, '[A-Z]{3}') AND regexp_full_match(year_value, '\d{4}')
        AND regexp_full_match(value_text, '-?\d+(\.\d+)?')
)
JOIN (VALUES
    ('pm25', 'PM25_EXPOSURE', 'Population-weighted PM2.5 exposure', 'ug/m3',
        'pm25-air-pollution.csv'),
    ('air_death', 'AIR_POLLUTION_DEATH_RATE',
        'Age-standardized mortality rate attributed to household and ambient air pollution',
        'deaths per 100,000 population', 'death-rate-household-and-ambient-air-pollution.csv')
) labels(dataset, indicator_code, indicator_nom, unite, source_fichier) USING (dataset)
GROUP BY ALL
HAVING count(DISTINCT amount) = 1
