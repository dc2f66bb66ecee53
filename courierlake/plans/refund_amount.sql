WITH {{settlement_fact}}
SELECT settlement_date, count(*) AS refund_lines, CAST(abs(sum(net_amount)) AS DECIMAL(18,4)) AS refund_amount
FROM settle_fact WHERE is_refund GROUP BY settlement_date
