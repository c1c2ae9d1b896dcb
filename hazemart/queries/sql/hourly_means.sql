-- The hourly means of the staged readings.
FROM {{means_of(FROM stg_pollution_mesure)}}
