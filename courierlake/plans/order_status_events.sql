SELECT md5(concat_ws('|', order_id, status, strftime(status_ts, '%Y-%m-%d %H:%M:%S.%f'), 'derived_from_orders')) AS event_id,
    order_id, status, status_ts, 'derived_from_orders' AS event_source,
    CAST(NULL AS TIMESTAMPTZ) AS ingested_at, CAST(NULL AS VARCHAR) AS source_file
FROM (
    SELECT order_id, 'PLACED' AS status, created_at AS status_ts FROM order_snapshot
    UNION ALL SELECT order_id, 'DELIVERED', delivered_at FROM order_snapshot
    UNION ALL SELECT order_id, 'CANCELLED', cancelled_at FROM order_snapshot)
WHERE status_ts IS NOT NULL AND order_id IS NOT NULL
