SELECT order_id, customer_id, vendor_id, driver_id, created_at, delivered_at, cancelled_at, status AS status_current,
    subtotal_amount AS order_value_app, delivery_fee, small_order_surcharge, discount_amount,
    cancelled_at IS NOT NULL AS is_cancelled, delivered_at IS NOT NULL AS is_delivered,
    TIMESTAMPTZ '2026-01-05 02:00:00+00' AS ingested_at, DATE '2026-01-05' AS source_snapshot_date
FROM order_snapshot WHERE order_id IS NOT NULL
