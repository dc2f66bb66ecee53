SELECT driver_id, count(*) AS repeated_payments, CAST(sum(n - 1) AS BIGINT) AS extra_payouts,
    CAST(sum(amount * (n - 1)) AS DECIMAL(18,4)) AS excess_amount
FROM (SELECT driver_id, order_id, payout_type, amount, paid_at, count(*) AS n
      FROM driver_payouts GROUP BY ALL HAVING count(*) > 1)
GROUP BY driver_id
