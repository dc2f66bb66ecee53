WITH {{vendor_history}}, {{fulfillment}},
t AS (
    SELECT order_id, min(status_ts) FILTER (WHERE status = 'ACCEPTED') AS acc, min(status_ts) FILTER (WHERE status = 'ARRIVED_AT_VENDOR') AS arr,
        min(status_ts) FILTER (WHERE status = 'PICKED_UP') AS pick
    FROM status_audit GROUP BY order_id
),
j AS (
    SELECT coalesce(a.neighborhood_canonical, 'UNMAPPED') AS area, is_late_delivery_45m AS is_late, epoch_us(placed_ts) AS p, epoch_us(acc) AS c,
        epoch_us(arr) AS r, epoch_us(pick) AS k, epoch_us(delivered_ts) AS d, acc IS NOT NULL AND arr IS NOT NULL AND pick IS NOT NULL AS m
    FROM ops LEFT JOIN t USING (order_id) LEFT JOIN area_spellings a ON a.spelling = ops.neighborhood_canonical
    WHERE delivery_cycle_minutes IS NOT NULL
)
SELECT area, is_late, count(*) AS orders, count(*) FILTER (WHERE m) AS measured_orders,
    avg((c - p) / 60000000.0) FILTER (WHERE m) AS avg_dispatch_minutes, avg((r - c) / 60000000.0) FILTER (WHERE m) AS avg_approach_minutes,
    avg((k - r) / 60000000.0) FILTER (WHERE m) AS avg_wait_minutes, avg((d - k) / 60000000.0) FILTER (WHERE m) AS avg_ride_minutes
FROM j GROUP BY ALL
