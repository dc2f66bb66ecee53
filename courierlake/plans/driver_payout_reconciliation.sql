WITH pay AS (SELECT * FROM driver_payouts WHERE payout_type = 'delivery' AND order_id IS NOT NULL),
ids AS (SELECT order_id FROM pay UNION SELECT order_id FROM order_snapshot WHERE delivered_at IS NOT NULL)
SELECT i.order_id, o.driver_id, o.delivered_at, count(p.payout_id) AS payouts, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,4)) AS paid_amount,
    CASE WHEN o.order_id IS NULL THEN 'UNKNOWN_ORDER' WHEN o.delivered_at IS NULL THEN 'NOT_DELIVERED' WHEN count(p.payout_id) = 0 THEN 'UNPAID'
         WHEN count(*) FILTER (WHERE p.driver_id IS DISTINCT FROM o.driver_id) > 0 OR o.driver_id IS NULL THEN 'OTHER_DRIVER'
         WHEN count(p.payout_id) > 1 THEN 'PAID_TWICE' ELSE 'PAID' END AS finding
FROM ids i LEFT JOIN order_snapshot o USING (order_id) LEFT JOIN pay p ON p.order_id = i.order_id
GROUP BY i.order_id, o.order_id, o.driver_id, o.delivered_at
