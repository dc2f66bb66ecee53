WITH {{vendor_history}}, {{fulfillment}}
SELECT neighborhood_canonical, count(*) AS delivered_orders, count(*) FILTER (WHERE is_late_delivery_45m) AS late_orders,
    count(*) FILTER (WHERE is_late_delivery_45m) / count(*) AS late_rate
FROM ops WHERE delivery_cycle_minutes IS NOT NULL GROUP BY neighborhood_canonical
