WITH {{vendor_history}}, {{fulfillment}}
SELECT coalesce(a.neighborhood_canonical, 'UNMAPPED') AS area, CAST(date_trunc('week', placed_ts) AS DATE) AS week_start_date,
    count(*) AS delivered_orders, count(*) FILTER (WHERE is_late_delivery_45m) AS late_orders,
    count(*) FILTER (WHERE is_late_delivery_45m) / count(*) AS late_rate
FROM ops LEFT JOIN area_spellings a ON a.spelling = ops.neighborhood_canonical
WHERE delivery_cycle_minutes IS NOT NULL GROUP BY ALL
