-- Great-circle distances in whole metres, for all pairs of stations that may be within 11 km.
SELECT a.station_code, b.station_code AS other_code, a.is_active AND b.is_active AS both_active,
    round(2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::INT AS distance_m
FROM dim_station a JOIN dim_station b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
