WITH t AS (
    SELECT order_id, min(CASE WHEN status = 'READY' THEN status_ts END) AS ready, min(CASE WHEN status = 'CANCELLED' THEN status_ts END) AS cancelled
    FROM status_audit WHERE status_ts IS NOT NULL GROUP BY order_id
), j AS (
    SELECT o.*, (t.cancelled IS NOT NULL AND t.ready IS NOT NULL AND t.ready < t.cancelled) AS wasted
    FROM order_snapshot o LEFT JOIN t ON t.order_id = o.order_id WHERE o.order_id IS NOT NULL
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS orders, count(cancelled_at) AS cancelled_orders,
    count(*) FILTER (WHERE wasted) AS cancelled_after_prep, count(*) FILTER (WHERE wasted) / count(*) AS rate,
    CAST(coalesce(sum(CASE WHEN wasted THEN subtotal_amount END), 0) AS DECIMAL(18,4)) AS wasted_value
FROM j GROUP BY 1
