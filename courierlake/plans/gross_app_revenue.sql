SELECT CAST(created_at AS DATE) AS order_date,
    CAST(sum(subtotal_amount + coalesce(delivery_fee, 0) + coalesce(small_order_surcharge, 0) - coalesce(discount_amount, 0)) AS DECIMAL(18,4)) AS gross_app_revenue,
    count(*) AS orders, count(*) FILTER (WHERE subtotal_amount IS NULL) AS orders_without_subtotal
FROM order_snapshot WHERE order_id IS NOT NULL GROUP BY 1
