-- However batches are cut, the stream ends with the means of all readings.
FROM {{hourly_means}}
