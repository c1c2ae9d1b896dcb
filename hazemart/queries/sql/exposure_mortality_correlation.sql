-- Death rate against exposure across countries.
WITH indicators AS {{active_country_indicators}}
SELECT annee, count(*) AS countries,
    nullif(corr(y.indicator_valeur, x.indicator_valeur), 'NaN') AS correlation,
    nullif(regr_slope(y.indicator_valeur, x.indicator_valeur), 'NaN') AS slope
FROM indicators x JOIN indicators y USING (pays_code, annee)
WHERE x.indicator_code = 'PM25_EXPOSURE' AND y.indicator_code = 'AIR_POLLUTION_DEATH_RATE'
GROUP BY ALL
