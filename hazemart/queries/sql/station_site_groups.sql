-- Sites, by following links until nothing new is reached.
WITH RECURSIVE links AS (
    SELECT station_code, other_code FROM {{station_distances}}
    WHERE both_active AND distance_m <= 2000
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.station_code, links.other_code
    FROM reached JOIN links ON links.station_code = reached.other_code
)
SELECT station_code, min(other_code) AS site_code, count(*) AS site_stations,
    (SELECT count(*) - 1 FROM links WHERE links.station_code = reached.station_code) AS neighbours
FROM reached
GROUP BY station_code
