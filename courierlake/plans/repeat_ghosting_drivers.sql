WITH {{typed_pings}}, {{ghosting}},
a AS (SELECT driver_id, CAST(date_trunc('week', hour_ts) AS DATE) AS w, count(*) AS h FROM availability GROUP BY ALL),
g AS (SELECT driver_id, CAST(date_trunc('week', accepted_ts) AS DATE) AS w, count(accepted_ts) AS acc,
             count(*) FILTER (WHERE ghosting_status NOT IN ('MOVED', 'NO_ACCEPTED_EVENT')) AS gh
      FROM ghosting GROUP BY ALL),
j AS (SELECT coalesce(a.driver_id, g.driver_id) AS driver_id, coalesce(a.w, g.w) AS w, coalesce(h, 0) AS h, coalesce(acc, 0) AS acc, coalesce(gh, 0) AS gh
      FROM a FULL OUTER JOIN g ON a.driver_id IS NOT DISTINCT FROM g.driver_id AND a.w IS NOT DISTINCT FROM g.w)
SELECT driver_id, count(*) AS high_weeks, min(w) AS first_week, max(w) AS last_week, CAST(sum(gh) AS BIGINT) AS ghosted_orders
FROM j WHERE h >= 10 AND acc >= 5 AND gh * 5 >= acc AND driver_id IS NOT NULL
GROUP BY driver_id HAVING count(*) >= 2
