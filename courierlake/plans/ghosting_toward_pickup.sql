WITH {{typed_pings}}, {{ghosting}},
d AS (
    SELECT w.order_id, w.driver_id, w.vendor_id, w.lat1, w.lon1, w.lat2, w.lon2, l.latitude AS vlat, l.longitude AS vlon
    FROM windows w LEFT JOIN vendor_locations l ON l.vendor_id = w.vendor_id
),
e AS (
    SELECT *,
        pow(sin(radians(vlat - lat1) / 2), 2) + cos(radians(lat1)) * cos(radians(vlat)) * pow(sin(radians(vlon - lon1) / 2), 2) AS a1,
        pow(sin(radians(vlat - lat2) / 2), 2) + cos(radians(lat2)) * cos(radians(vlat)) * pow(sin(radians(vlon - lon2) / 2), 2) AS a2
    FROM d
),
f AS (
    SELECT order_id, driver_id, vendor_id,
        CASE WHEN a1 IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1.0, a1))) END AS start_distance_m,
        CASE WHEN a2 IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1.0, a2))) END AS end_distance_m
    FROM e
)
SELECT *, start_distance_m - end_distance_m AS closed_in_meters, start_distance_m - end_distance_m > 50 AS moved_toward_vendor FROM f
