WITH {{vendor_history}}, {{fulfillment}}, {{typed_pings}},
demand AS (
    SELECT date_trunc('hour', placed_ts) AS hour_ts, neighborhood_canonical, count(*) AS orders_placed,
        count(*) FILTER (WHERE is_late_delivery_45m) AS late_orders, count(cancelled_ts) AS cancelled_orders,
        avg(delivery_cycle_minutes) AS avg_delivery_cycle_minutes
    FROM ops GROUP BY ALL
),
supply AS (SELECT hour_ts, count(*) AS active_drivers FROM availability GROUP BY hour_ts)
SELECT d.hour_ts, d.neighborhood_canonical, d.orders_placed, d.late_orders, d.cancelled_orders, d.avg_delivery_cycle_minutes,
    coalesce(s.active_drivers, 0) AS active_drivers,
    CASE WHEN coalesce(s.active_drivers, 0) > 0 THEN d.orders_placed / s.active_drivers END AS orders_per_active_driver,
    CASE WHEN d.orders_placed < 5 THEN 'LOW_VOLUME' WHEN coalesce(s.active_drivers, 0) = 0 THEN 'NO_SUPPLY'
         WHEN d.late_orders * 10 >= d.orders_placed * 3 THEN 'SERVICE_DEGRADED'
         WHEN d.orders_placed >= 2 * s.active_drivers THEN 'DRIVER_SCARCITY' ELSE 'NORMAL' END AS surge_signal
FROM demand d LEFT JOIN supply s ON s.hour_ts = d.hour_ts
