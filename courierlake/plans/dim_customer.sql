SELECT p.customer_id, p.created_at AS signup_at, o.first_order_at, coalesce(o.n, 0) AS order_count,
    nullif(regexp_replace(lower(nullif(trim(p.acquisition_channel, ' '), '')), '\s+', '_', 'g'), '') AS acquisition_channel,
    p.acquisition_campaign, coalesce(p.is_test_user, false) AS is_test_user
FROM customer_profiles p
LEFT JOIN (SELECT customer_id, min(created_at) AS first_order_at, count(*) AS n FROM order_snapshot WHERE customer_id IS NOT NULL GROUP BY 1) o
  ON o.customer_id = p.customer_id
