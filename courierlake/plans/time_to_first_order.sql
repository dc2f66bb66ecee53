WITH f AS (SELECT customer_id, min(created_at) AS first_order_at FROM order_snapshot WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (
    SELECT nullif(regexp_replace(lower(nullif(trim(p.acquisition_channel, ' '), '')), '\s+', '_', 'g'), '') AS ch,
        p.created_at AS signup_at, f.first_order_at
    FROM customer_profiles p LEFT JOIN f ON f.customer_id = p.customer_id
)
SELECT ch AS acquisition_channel, count(*) AS customers, count(*) FILTER (WHERE first_order_at IS NULL) AS never_ordered,
    quantile_cont((epoch_us(first_order_at) - epoch_us(signup_at)) / 86400000000.0, 0.5) AS median_days
FROM c GROUP BY ch
