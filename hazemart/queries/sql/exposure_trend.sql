-- Published exposure and its yearly change.
WITH years AS (
    SELECT pays_code, pays_nom, annee, indicator_valeur AS exposure
    FROM {{active_country_indicators}} WHERE indicator_code = 'PM25_EXPOSURE'
)
SELECT years.*, years.exposure - earlier.exposure AS exposure_change
FROM years LEFT JOIN years earlier
    ON earlier.pays_code = years.pays_code AND earlier.annee = years.annee - 1
