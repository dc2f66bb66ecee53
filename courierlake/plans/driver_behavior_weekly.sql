WITH {{typed_pings}}, {{ghosting}},
a AS (SELECT driver_id, CAST(date_trunc('week', hour_ts) AS DATE) AS w, count(*) AS active_hours, sum(ping_count) AS total_pings
      FROM availability GROUP BY ALL),
g AS (SELECT driver_id, CAST(date_trunc('week', accepted_ts) AS DATE) AS w, count(accepted_ts) AS acc,
             count(*) FILTER (WHERE ghosting_status NOT IN ('MOVED', 'NO_ACCEPTED_EVENT')) AS ghosted
      FROM ghosting GROUP BY ALL),
j AS (
    SELECT coalesce(a.driver_id, g.driver_id) AS driver_id, coalesce(a.w, g.w) AS week_start_date,
        coalesce(a.active_hours, 0) AS active_hours, coalesce(a.total_pings, 0) AS total_pings,
        coalesce(g.acc, 0) AS orders_with_accepted_event, coalesce(g.ghosted, 0) AS ghosted_orders
    FROM a FULL OUTER JOIN g ON a.driver_id IS NOT DISTINCT FROM g.driver_id AND a.w IS NOT DISTINCT FROM g.w
)
SELECT driver_id, week_start_date, active_hours, CAST(total_pings AS BIGINT) AS total_pings, orders_with_accepted_event, ghosted_orders,
    CASE WHEN orders_with_accepted_event > 0 THEN ghosted_orders / orders_with_accepted_event END AS ghosting_rate,
    CASE WHEN active_hours >= 10 AND orders_with_accepted_event >= 5 AND ghosted_orders * 5 >= orders_with_accepted_event THEN 'HIGH_GHOSTING'
         WHEN active_hours = 0 AND orders_with_accepted_event = 0 THEN 'INACTIVE' ELSE 'OK' END AS driver_week_status
FROM j
