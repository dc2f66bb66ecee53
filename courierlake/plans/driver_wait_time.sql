WITH t AS (
    SELECT order_id, (epoch_us(min(CASE WHEN status = 'READY' THEN status_ts END)) - epoch_us(min(CASE WHEN status = 'ARRIVED_AT_VENDOR' THEN status_ts END))) / 60000000.0 AS w
    FROM status_audit WHERE status_ts IS NOT NULL GROUP BY order_id
)
SELECT o.vendor_id, count(*) AS orders_measured, avg(t.w) AS avg_driver_wait_minutes
FROM t JOIN order_snapshot o ON o.order_id = t.order_id WHERE t.w IS NOT NULL GROUP BY o.vendor_id
