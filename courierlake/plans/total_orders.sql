SELECT CAST(created_at AS DATE) AS order_date, count(DISTINCT order_id) AS total_orders
FROM order_snapshot WHERE order_id IS NOT NULL GROUP BY 1
