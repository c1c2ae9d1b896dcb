-- The hourly fact after a delivery is merged in.
WITH batch AS {{delivered_facts}} FROM {{merged_facts(FROM batch)}}
