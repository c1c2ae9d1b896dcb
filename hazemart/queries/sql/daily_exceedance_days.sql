-- Days whose mean is above the threshold.
SELECT station_code, annee, parameter_code, count(*) AS days_observed,
    count(*) FILTER (facts >= 18) AS days_valid,
    count(*) FILTER (facts >= 18 AND total > facts * {{who_threshold(parameter_code)}})
        AS days_exceeded,
    max(total::DOUBLE / facts) FILTER (facts >= 18) AS worst_daily_mean
FROM (
    SELECT station_code, annee, parameter_code, date_heure_utc::DATE, count(*) AS facts,
        sum(valeur) AS total
    FROM {{series_facts}} WHERE parameter_code IN ('pm25', 'pm10', 'no2') GROUP BY ALL
)
GROUP BY ALL
