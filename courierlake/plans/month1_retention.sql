WITH f AS (SELECT customer_id, min(created_at) AS first_order_at FROM order_snapshot WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (
    SELECT p.customer_id, nullif(regexp_replace(lower(nullif(trim(p.acquisition_channel, ' '), '')), '\s+', '_', 'g'), '') AS ch,
        CAST(date_trunc('month', f.first_order_at) AS DATE) AS cohort_month
    FROM customer_profiles p JOIN f ON f.customer_id = p.customer_id
    WHERE f.first_order_at IS NOT NULL
),
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS m FROM order_snapshot WHERE customer_id IS NOT NULL)
SELECT ch AS acquisition_channel, cohort_month, count(*) AS cohort_size,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM act WHERE act.customer_id = c.customer_id AND act.m = cohort_month + INTERVAL 1 MONTH)) AS retained,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM act WHERE act.customer_id = c.customer_id AND act.m = cohort_month + INTERVAL 1 MONTH)) / count(*) AS retention_rate
FROM c GROUP BY ALL
