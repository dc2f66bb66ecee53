WITH t AS (
    SELECT order_id, min(CASE WHEN status = 'READY' THEN status_ts END) AS ready, min(CASE WHEN status = 'CANCELLED' THEN status_ts END) AS cancelled
    FROM status_audit WHERE status_ts IS NOT NULL GROUP BY order_id
)
SELECT o.vendor_id, count(*) AS orders,
    count(*) FILTER (WHERE t.cancelled IS NOT NULL AND t.ready IS NOT NULL AND t.ready < t.cancelled) AS cancelled_after_prep,
    count(*) FILTER (WHERE t.cancelled IS NOT NULL AND t.ready IS NOT NULL AND t.ready < t.cancelled) / count(*) AS rate
FROM order_snapshot o LEFT JOIN t ON t.order_id = o.order_id WHERE o.order_id IS NOT NULL GROUP BY o.vendor_id
