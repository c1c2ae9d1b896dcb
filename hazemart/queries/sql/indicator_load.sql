-- The annual fact after the CSV records are merged in.
WITH kept AS (
    SELECT pays_code, fact.* EXCLUDE (id_pays)
    FROM fait_indicateur_air_annuel fact JOIN dim_pays USING (id_pays)
), batch AS (
    FROM {{valid_indicators}}
    WHERE pays_code IN (SELECT pays_code FROM dim_pays WHERE source_active_station)
)
SELECT batch.*, coalesce(inserted_at_utc, {{as_of}}) AS inserted_at_utc
FROM batch LEFT JOIN kept USING (pays_code, annee, indicator_code)
UNION ALL
FROM kept ANTI JOIN batch USING (pays_code, annee, indicator_code)
