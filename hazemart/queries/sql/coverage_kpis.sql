-- The headline counts.
SELECT (SELECT count(*) FROM dim_pays WHERE source_active_station) AS active_countries,
    (SELECT count(*) FROM dim_station WHERE is_active) AS active_stations,
    count(*) AS fact_rows, max(inserted_at_utc) AS latest_inserted_at_utc
FROM fait_pollution_heure
