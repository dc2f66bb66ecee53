WITH {{settlement_fact}},
per_order AS (
    SELECT order_id,
        CAST(sum(CASE WHEN NOT is_refund THEN coalesce(net_amount, 0) ELSE 0 END) AS DECIMAL(18,4)) AS settled,
        CAST(sum(CASE WHEN is_refund THEN coalesce(net_amount, 0) ELSE 0 END) AS DECIMAL(18,4)) AS refunds,
        count(*) AS n, count(*) FILTER (WHERE is_refund) AS n_ref, count(*) FILTER (WHERE NOT is_refund) AS n_non
    FROM settle_fact WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.vendor_id, o.driver_id, o.created_at, o.delivered_at, o.cancelled_at,
    o.status AS status_current, o.subtotal_amount AS order_value_app, o.delivery_fee, o.small_order_surcharge, o.discount_amount,
    CAST(o.subtotal_amount + coalesce(o.delivery_fee, 0) + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) AS DECIMAL(18,4)) AS app_total_amount,
    p.settled AS settled_net_amount, p.refunds AS refund_net_amount,
    p.n AS matched_settlement_lines, p.n_ref AS refund_settlement_lines, p.n_non AS non_refund_settlement_lines,
    CAST(o.subtotal_amount + coalesce(o.delivery_fee, 0) + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) - p.settled AS DECIMAL(18,4)) AS app_vs_settlement_net_diff,
    CAST(NULL AS DECIMAL(18,4)) AS driver_payout_amount, CAST(NULL AS DECIMAL(18,4)) AS driver_surge_bonus_amount,
    CAST(coalesce(p.settled, 0) + coalesce(p.refunds, 0) AS DECIMAL(18,4)) AS net_revenue_provisional
FROM order_snapshot o LEFT JOIN per_order p ON p.order_id = o.order_id
WHERE o.order_id IS NOT NULL
