WITH {{settlement_fact}},
c AS (SELECT order_id, count(*) AS charge_lines, CAST(sum(gross_amount) AS DECIMAL(18,4)) AS settled_gross
      FROM settle_fact WHERE order_id IS NOT NULL AND NOT is_refund GROUP BY order_id)
SELECT c.order_id, c.charge_lines,
    CAST(o.subtotal_amount + o.delivery_fee + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) AS DECIMAL(18,4)) AS app_total_amount,
    c.settled_gross,
    CAST(o.subtotal_amount + o.delivery_fee + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) - c.settled_gross AS DECIMAL(18,4)) AS discrepancy
FROM c JOIN order_snapshot o ON o.order_id = c.order_id
WHERE o.subtotal_amount + o.delivery_fee + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) IS NOT NULL
  AND c.settled_gross IS NOT NULL
  AND CAST(o.subtotal_amount + o.delivery_fee + coalesce(o.small_order_surcharge, 0) - coalesce(o.discount_amount, 0) AS DECIMAL(18,4)) <> c.settled_gross
