-- The calendar of all hours seen.
SELECT moment AS date_heure_utc, moment::DATE AS date_locale, year(moment)::SMALLINT AS annee,
    quarter(moment)::SMALLINT AS trimestre, month(moment)::SMALLINT AS mois,
    week(moment)::SMALLINT AS semaine, day(moment)::SMALLINT AS jour,
    hour(moment)::SMALLINT AS heure, dayname(moment) AS jour_semaine,
    isodow(moment) > 5 AS is_weekend, {{season(moment)}} AS saison
FROM (
    SELECT date_trunc('hour', date_heure_utc) AS moment FROM stg_pollution_mesure
    UNION SELECT bucket_utc FROM {{weather_times}}
)
WHERE moment IS NOT NULL
