-- The cards' measures under a selection, given as the tables picked_countries, picked_stations,
-- picked_years and picked_pollutants. The passing rows hide the stored tables of their names.
WITH dim_pays AS (FROM picked_countries),
dim_station AS (FROM picked_stations SEMI JOIN dim_pays USING (id_pays)),
fait_pollution_heure AS (
    FROM main.fait_pollution_heure
    SEMI JOIN dim_station USING (id_station) SEMI JOIN picked_pollutants USING (id_polluant)
    WHERE year(date_heure_utc) IN (FROM picked_years)
),
fait_indicateur_air_annuel AS (
    FROM main.fait_indicateur_air_annuel WHERE annee IN (FROM picked_years)
)
SELECT 'coverage_kpis' AS card, NULL::TEXT AS item, NULL::SMALLINT AS annee,
    unnest(['active_countries', 'active_stations', 'fact_rows']) AS measure,
    unnest([active_countries, active_stations, fact_rows])::DOUBLE AS value
FROM {{coverage_kpis}}
UNION ALL
SELECT 'quality_kpis', NULL, NULL, unnest(['mean_aqi', 'exceedance_rate']),
    unnest([mean_aqi, exceedance_rate])
FROM {{quality_kpis}}
UNION ALL
SELECT 'station_map', station_code, NULL, 'fact_rows', fact_rows FROM {{station_map}}
UNION ALL
SELECT 'critical_stations', station_code, NULL, 'mean_aqi', mean_aqi FROM {{critical_stations}}
UNION ALL
SELECT 'station_vs_country_pm25', pays_code, annee, 'station_pm25_moyen', station_pm25_moyen
FROM {{station_vs_country_pm25}}
UNION ALL
SELECT 'exposure_trend', pays_code, annee, 'exposure', exposure FROM {{exposure_trend}}
UNION ALL
SELECT 'death_rate_comparison', pays_code, NULL, unnest(['death_rate', 'rank_no']),
    unnest([death_rate, rank_no])
FROM {{death_rate_comparison}}
