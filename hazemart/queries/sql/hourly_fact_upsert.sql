-- The hourly fact after the staged readings are merged in.
WITH batch AS {{hourly_fact_build}} FROM {{merged_facts(FROM batch)}}
