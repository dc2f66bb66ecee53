WITH {{typed_pings}},
rides AS (
    SELECT order_id, driver_id, picked_up_at, delivered_at FROM order_snapshot
    WHERE order_id IS NOT NULL AND driver_id IS NOT NULL AND picked_up_at <= delivered_at
),
near AS (
    SELECT r.*, p.ping_ts, CAST(p.latitude AS DOUBLE) AS lat, CAST(p.longitude AS DOUBLE) AS lon
    FROM rides r LEFT JOIN pings p ON p.driver_id = r.driver_id AND p.ping_ts BETWEEN r.picked_up_at AND r.delivered_at
        AND abs(p.latitude) <= 90 AND abs(p.longitude) <= 180 AND NOT (p.latitude = 0 AND p.longitude = 0)
),
steps AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
        epoch_us(coalesce(ping_ts, delivered_at)) - epoch_us(coalesce(lag(ping_ts) OVER w, picked_up_at)) AS gap,
        first(lat) OVER a AS lat1, first(lon) OVER a AS lon1, last(lat) OVER a AS lat2, last(lon) OVER a AS lon2
    FROM near WINDOW w AS (PARTITION BY order_id ORDER BY ping_ts, lat, lon),
        a AS (PARTITION BY order_id ORDER BY ping_ts, lat, lon ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT order_id, driver_id, picked_up_at, delivered_at, count(ping_ts) AS ping_count,
    CASE WHEN count(ping_ts) > 1 THEN sum(2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(lat - lat0) / 2), 2)
        + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2))))) FILTER (WHERE lat0 IS NOT NULL) END AS route_meters,
    CASE WHEN count(ping_ts) > 1 THEN 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(first(lat2) - first(lat1)) / 2), 2)
        + cos(radians(first(lat1))) * cos(radians(first(lat2))) * pow(sin(radians(first(lon2) - first(lon1)) / 2), 2)))) END AS direct_meters,
    greatest(max(gap), epoch_us(delivered_at) - coalesce(epoch_us(max(ping_ts)), epoch_us(picked_up_at))) / 1000000.0 AS longest_gap_seconds
FROM steps GROUP BY order_id, driver_id, picked_up_at, delivered_at
