-- Countries ranked by their 2019 death rate.
SELECT pays_code, pays_nom, indicator_valeur AS death_rate,
    (rank() OVER (ORDER BY indicator_valeur DESC))::INT AS rank_no
FROM {{active_country_indicators}}
WHERE indicator_code = 'AIR_POLLUTION_DEATH_RATE' AND annee = 2019
