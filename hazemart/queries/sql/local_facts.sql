-- Hourly facts with their station, pollutant and local time.
SELECT *, timezone(
    if(timezone_name IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'),
        timezone_name, 'UTC'),
    timezone('UTC', date_heure_utc)) AS local_time
FROM {{series_facts}}
