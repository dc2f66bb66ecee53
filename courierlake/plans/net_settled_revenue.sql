WITH {{settlement_fact}}
SELECT settlement_date, CAST(sum(CASE WHEN NOT is_refund THEN net_amount END) AS DECIMAL(18,4)) AS net_settled_revenue,
    count(*) FILTER (WHERE NOT is_refund) AS lines
FROM settle_fact GROUP BY settlement_date
