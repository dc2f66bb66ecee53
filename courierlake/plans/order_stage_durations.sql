WITH t AS (
    SELECT order_id,
        min(CASE WHEN status = 'COOKING' THEN status_ts END) AS cooking,
        min(CASE WHEN status = 'READY' THEN status_ts END) AS ready,
        min(CASE WHEN status = 'ARRIVED_AT_VENDOR' THEN status_ts END) AS arrived,
        min(CASE WHEN status = 'PICKED_UP' THEN status_ts END) AS picked,
        min(CASE WHEN status = 'CANCELLED' THEN status_ts END) AS cancelled
    FROM status_audit WHERE status_ts IS NOT NULL GROUP BY order_id
)
SELECT order_id,
    (epoch_us(ready) - epoch_us(cooking)) / 60000000.0 AS kitchen_time_minutes,
    (epoch_us(ready) - epoch_us(arrived)) / 60000000.0 AS driver_wait_to_ready_minutes,
    (epoch_us(picked) - epoch_us(arrived)) / 60000000.0 AS driver_wait_to_pickup_minutes,
    CASE WHEN cancelled IS NULL THEN NULL WHEN ready IS NULL THEN false ELSE ready < cancelled END AS cancelled_after_food_prepared
FROM t
