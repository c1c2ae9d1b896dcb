-- The hourly fact after all responses of the stored active stations are merged in.
WITH landed AS {{flatten_measurements}}, batch AS {{facts_of(FROM landed)}}
FROM {{merged_facts(FROM batch)}}
