WITH o AS (SELECT order_id, CAST(date_trunc('week', created_at) AS DATE) AS w, surge_fee_amount, delivered_at FROM order_snapshot WHERE order_id IS NOT NULL),
fees AS (SELECT w, sum(surge_fee_amount) AS f FROM o WHERE delivered_at IS NOT NULL GROUP BY w),
bonus AS (SELECT o.w, sum(p.amount) AS b FROM driver_payouts p JOIN o ON o.order_id = p.order_id WHERE p.payout_type = 'surge_bonus' GROUP BY o.w)
SELECT coalesce(fees.w, bonus.w) AS week_start_date, CAST(coalesce(f, 0) AS DECIMAL(18,4)) AS surge_fees,
    CAST(coalesce(b, 0) AS DECIMAL(18,4)) AS surge_bonus, CAST(coalesce(f, 0) - coalesce(b, 0) AS DECIMAL(18,4)) AS surge_margin
FROM fees FULL OUTER JOIN bonus ON fees.w IS NOT DISTINCT FROM bonus.w
