WITH {{typed_pings}}, {{ghosting}},
a AS (SELECT driver_id, CAST(date_trunc('week', hour_ts) AS DATE) AS w, count(*) AS h FROM availability GROUP BY ALL),
g AS (SELECT driver_id, CAST(date_trunc('week', accepted_ts) AS DATE) AS w, count(accepted_ts) AS acc,
             count(*) FILTER (WHERE ghosting_status NOT IN ('MOVED', 'NO_ACCEPTED_EVENT')) AS gh
      FROM ghosting GROUP BY ALL),
wk AS (SELECT coalesce(a.driver_id, g.driver_id) AS driver_id, coalesce(a.w, g.w) AS week_start_date, coalesce(h, 0) AS active_hours,
              coalesce(acc, 0) AS orders_with_accepted_event, coalesce(gh, 0) AS ghosted_orders
       FROM a FULL OUTER JOIN g ON a.driver_id IS NOT DISTINCT FROM g.driver_id AND a.w IS NOT DISTINCT FROM g.w),
scored AS (
    SELECT *, CASE WHEN orders_with_accepted_event > 0 THEN ghosted_orders / orders_with_accepted_event END AS ghosting_rate,
        CASE WHEN active_hours >= 10 AND orders_with_accepted_event >= 5 AND ghosted_orders * 5 >= orders_with_accepted_event THEN 'HIGH_GHOSTING'
             WHEN active_hours = 0 AND orders_with_accepted_event = 0 THEN 'INACTIVE' ELSE 'OK' END AS driver_week_status
    FROM wk
),
grid AS (
    SELECT r.driver_id, CAST(w AS DATE) AS week_start_date
    FROM driver_roster r, (SELECT unnest(generate_series(DATE '2025-07-07', DATE '2025-12-29', INTERVAL 7 DAY)) AS w)
    WHERE r.onboarding_date IS NULL OR CAST(w AS DATE) + 6 >= r.onboarding_date
),
rows_ AS (
    SELECT driver_id, week_start_date, active_hours, orders_with_accepted_event, ghosted_orders, ghosting_rate, driver_week_status FROM scored
    UNION ALL
    SELECT g.driver_id, g.week_start_date, 0, 0, 0, NULL, 'INACTIVE' FROM grid g
    WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.driver_id = g.driver_id AND s.week_start_date = g.week_start_date)
)
SELECT x.driver_id, x.week_start_date, lower(trim(r.vehicle_type, ' ')) AS vehicle_type, x.active_hours, x.orders_with_accepted_event,
    x.ghosted_orders, x.ghosting_rate, x.driver_week_status
FROM rows_ x LEFT JOIN driver_roster r ON r.driver_id = x.driver_id
