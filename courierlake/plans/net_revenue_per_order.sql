WITH {{settlement_fact}},
per_order AS (
    SELECT order_id,
        sum(CASE WHEN NOT is_refund THEN coalesce(net_amount, 0) ELSE 0 END) AS settled,
        sum(CASE WHEN is_refund THEN coalesce(net_amount, 0) ELSE 0 END) AS refunds
    FROM settle_fact WHERE order_id IS NOT NULL GROUP BY order_id
),
paid AS (SELECT order_id, sum(amount) AS p FROM driver_payouts WHERE order_id IS NOT NULL GROUP BY order_id),
o AS (
    SELECT CAST(o.subtotal_amount + coalesce(o.delivery_fee, 0) + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) AS DECIMAL(18,4)) AS total,
        CAST(coalesce(p.settled, 0) + coalesce(p.refunds, 0) - coalesce(pd.p, 0) AS DECIMAL(18,4)) AS net
    FROM order_snapshot o JOIN per_order p ON p.order_id = o.order_id LEFT JOIN paid pd ON pd.order_id = o.order_id
    WHERE o.order_id IS NOT NULL
)
SELECT CASE WHEN total IS NULL THEN 'UNKNOWN' WHEN total < 30 THEN '<30' WHEN total < 60 THEN '30-60' WHEN total < 100 THEN '60-100' ELSE '100+' END AS size_band,
    count(*) AS orders, CAST(sum(net) AS DECIMAL(18,4)) AS total_net, CAST(round(sum(net) / count(*), 4) AS DECIMAL(18,4)) AS avg_net
FROM o GROUP BY 1
