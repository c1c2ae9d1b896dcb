-- The size of each published view.
SELECT 'vw_active_station_countries' AS view_name, count(*) AS row_count, 4 AS column_count
FROM {{active_station_countries}}
UNION ALL
SELECT 'vw_pollution_annuelle_station', count(*), 12 FROM {{annual_station_pollution}}
UNION ALL
SELECT 'vw_air_indicators_active_countries', count(*), 9 FROM {{active_country_indicators}}
UNION ALL
SELECT 'vw_correlation_sante_pollution', count(*), 9 FROM {{station_vs_country_pm25}}
UNION ALL
SELECT 'vw_etl_refresh_status', count(*), 12 FROM etl_refresh_log
