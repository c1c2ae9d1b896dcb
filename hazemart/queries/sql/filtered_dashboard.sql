-- The main cards for a region and for two cities.
SELECT 'region' AS selection, * FROM (
    WITH picked_countries AS (FROM dim_pays WHERE continent IN ('Asia', 'Europe')),
    picked_stations AS (FROM dim_station),
    picked_years AS (VALUES (2019), (2024)),
    picked_pollutants AS (FROM dim_polluant WHERE parameter_code = 'pm25')
    FROM {{dashboard_cards}}
)
UNION ALL
SELECT 'city', * FROM (
    WITH picked_stations AS (FROM dim_station WHERE ville IN ('Velmora', 'Unknown')),
    picked_countries AS (FROM dim_pays SEMI JOIN picked_stations USING (id_pays)),
    picked_years AS (FROM range(10000)),
    picked_pollutants AS (FROM dim_polluant)
    FROM {{dashboard_cards}}
)
