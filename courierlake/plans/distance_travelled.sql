WITH {{typed_pings}},
steps AS (
    SELECT driver_id, event_date,
        CAST(lag(latitude) OVER w AS DOUBLE) AS lat1, CAST(lag(longitude) OVER w AS DOUBLE) AS lon1,
        CAST(latitude AS DOUBLE) AS lat2, CAST(longitude AS DOUBLE) AS lon2
    FROM pings WHERE driver_id IS NOT NULL
    WINDOW w AS (PARTITION BY driver_id, event_date ORDER BY ping_ts, latitude NULLS LAST, longitude NULLS LAST)
)
SELECT driver_id, event_date, count(*) AS pings,
    coalesce(sum(CASE WHEN a IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1.0, a))) END), 0.0) AS distance_meters
FROM (SELECT *, pow(sin(radians(lat2 - lat1) / 2), 2)
        + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a FROM steps)
GROUP BY driver_id, event_date
