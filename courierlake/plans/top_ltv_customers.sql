WITH {{settlement_fact}},
per_order AS (
    SELECT order_id,
        sum(CASE WHEN NOT is_refund THEN coalesce(net_amount, 0) ELSE 0 END) AS settled,
        sum(CASE WHEN is_refund THEN coalesce(net_amount, 0) ELSE 0 END) AS refunds
    FROM settle_fact WHERE order_id IS NOT NULL GROUP BY order_id
),
ltv AS (
    SELECT o.customer_id, CAST(sum(coalesce(p.settled, 0) + coalesce(p.refunds, 0)) AS DECIMAL(18,4)) AS ltv, count(*) AS orders
    FROM order_snapshot o LEFT JOIN per_order p ON p.order_id = o.order_id
    WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL GROUP BY o.customer_id
),
ranked AS (SELECT *, row_number() OVER (ORDER BY ltv DESC, customer_id) AS ltv_rank FROM ltv),
drops AS (
    SELECT customer_id, arg_min(k, struct_pack(n := -n, k := k)) AS usual_dropoff
    FROM (SELECT customer_id, k, count(*) AS n FROM (
            SELECT customer_id, nullif(lower(regexp_replace(coalesce(trim(dropoff_area, ' '), ''), '[^A-Za-z0-9 ]', '', 'g')), '') AS k
            FROM order_snapshot WHERE customer_id IS NOT NULL) WHERE k IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
)
SELECT r.customer_id, r.ltv_rank, r.ltv, r.orders, d.usual_dropoff
FROM ranked r LEFT JOIN drops d ON d.customer_id = r.customer_id
WHERE r.ltv_rank <= ceil((SELECT count(*) FROM ltv) / 100.0)
