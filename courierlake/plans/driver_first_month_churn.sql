WITH {{typed_pings}}, {{assignments}},
n AS (SELECT driver_id, onboarding_date AS d FROM driver_roster WHERE onboarding_date BETWEEN DATE '2025-07-07' AND DATE '2025-11-06'),
offered AS (SELECT n.driver_id, f.order_id, f.accepted_ts FROM n JOIN fact_assign f ON f.driver_id = n.driver_id AND CAST(f.assigned_ts AS DATE) BETWEEN n.d AND n.d + 29),
wait AS (
    SELECT order_id, (epoch_us(min(status_ts) FILTER (WHERE status = 'PICKED_UP')) - epoch_us(min(status_ts) FILTER (WHERE status = 'ARRIVED_AT_VENDOR'))) / 60000000.0 AS w
    FROM status_audit GROUP BY order_id
),
x AS (
    SELECT n.driver_id, n.d AS onboarding_date,
        (SELECT count(*) FROM availability a WHERE a.driver_id = n.driver_id AND CAST(a.hour_ts AS DATE) BETWEEN n.d AND n.d + 29) AS active_hours,
        (SELECT count(*) FROM offered o WHERE o.driver_id = n.driver_id) AS offers,
        (SELECT count(accepted_ts) FROM offered o WHERE o.driver_id = n.driver_id) AS accepted_offers,
        (SELECT avg(w) FROM wait WHERE order_id IN (SELECT order_id FROM offered o WHERE o.driver_id = n.driver_id AND accepted_ts IS NOT NULL)) AS avg_wait_minutes,
        CAST(coalesce((SELECT sum(amount) FROM driver_payouts p WHERE p.driver_id = n.driver_id AND CAST(p.paid_at AS DATE) BETWEEN n.d AND n.d + 29), 0) AS DECIMAL(18,4)) AS earnings,
        (SELECT count(*) FROM availability a WHERE a.driver_id = n.driver_id AND CAST(a.hour_ts AS DATE) BETWEEN n.d + 30 AND n.d + 59) AS later
    FROM n
)
SELECT * EXCLUDE (later), CASE WHEN active_hours > 0 THEN later = 0 END AS has_left FROM x
