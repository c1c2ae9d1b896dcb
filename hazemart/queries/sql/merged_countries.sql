-- The country dimension after a delivery. The ids of new members are not stated, and are null.
WITH batch AS (
    SELECT pays_code, min(pays_nom) AS pays_nom FROM {{parse_stations}} WHERE is_active GROUP BY ALL
)
SELECT id_pays, pays_code, batch.pays_nom,
    coalesce(MAP {
        'FRA': 'Europe', 'GBR': 'Europe', 'DEU': 'Europe', 'ESP': 'Europe',
        'SEN': 'Africa', 'EGY': 'Africa', 'IND': 'Asia', 'CHN': 'Asia'
    }[pays_code], 'Other') AS continent,
    true AS source_active_station, id_pays IS NULL AS is_new
FROM batch LEFT JOIN dim_pays USING (pays_code)
UNION ALL
SELECT *, false FROM dim_pays ANTI JOIN batch USING (pays_code)
