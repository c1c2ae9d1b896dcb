-- The headline air-quality figures.
SELECT count(*) AS fact_rows, avg(indice_aqi) AS mean_aqi,
    avg(seuil_oms_depasse::INT) AS exceedance_rate, max(inserted_at_utc) AS latest_inserted_at_utc
FROM {{star}}
