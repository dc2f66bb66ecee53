SELECT order_id,
    CAST(strftime(created_at, '%Y%m%d') AS INTEGER) AS created_date_id, CAST(strftime(created_at, '%H%M%S') AS INTEGER) AS created_time_id,
    CAST(strftime(delivered_at, '%Y%m%d') AS INTEGER) AS delivered_date_id, CAST(strftime(delivered_at, '%H%M%S') AS INTEGER) AS delivered_time_id
FROM order_snapshot WHERE order_id IS NOT NULL
