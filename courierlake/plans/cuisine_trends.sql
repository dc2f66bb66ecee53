WITH {{vendor_history}}, {{fulfillment}},
m AS (SELECT cuisine_type, CAST(date_trunc('month', placed_ts) AS DATE) AS mon FROM ops
      WHERE cuisine_type IS NOT NULL AND CAST(date_trunc('month', placed_ts) AS DATE) IN (DATE '2025-10-01', DATE '2025-11-01', DATE '2025-12-01'))
SELECT cuisine_type,
    count(*) FILTER (WHERE mon = DATE '2025-10-01') AS m1_orders,
    count(*) FILTER (WHERE mon = DATE '2025-11-01') AS m2_orders,
    count(*) FILTER (WHERE mon = DATE '2025-12-01') AS m3_orders,
    (count(*) FILTER (WHERE mon = DATE '2025-12-01') - count(*) FILTER (WHERE mon = DATE '2025-10-01')) / 2.0 AS slope,
    (count(*) FILTER (WHERE mon = DATE '2025-12-01') - count(*) FILTER (WHERE mon = DATE '2025-10-01')) < 0 AS is_falling
FROM m GROUP BY cuisine_type
