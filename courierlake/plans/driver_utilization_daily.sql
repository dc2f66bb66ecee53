WITH {{typed_pings}}, {{assignments}},
busy AS (
    SELECT DISTINCT order_id, driver_id, assignment_attempt, accepted_ts AS s, dropoff_ts AS e
    FROM fact_assign WHERE accepted_ts < dropoff_ts AND driver_id IS NOT NULL
),
parts AS (
    SELECT driver_id, CAST(day AS DATE) AS day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e
    FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS day FROM busy)
    WHERE greatest(s, day) < least(e, day + INTERVAL 1 DAY)
),
marked AS (
    SELECT *, max(e) OVER (PARTITION BY driver_id, day ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM parts
),
lengths AS (
    SELECT driver_id, day, sum(greatest(0, epoch_us(e) - greatest(epoch_us(s), coalesce(epoch_us(reached), 0)))) / 60000000.0 AS busy_minutes
    FROM marked GROUP BY ALL
),
parallel AS (
    SELECT driver_id, day, max(n) AS n FROM (
        SELECT a.driver_id, a.day, a.s, count(*) AS n FROM (SELECT DISTINCT driver_id, day, s FROM parts) a
        JOIN parts b ON b.driver_id = a.driver_id AND b.day = a.day AND b.s <= a.s AND a.s < b.e GROUP BY ALL)
    GROUP BY ALL
),
idle AS (
    SELECT p.driver_id, p.event_date AS day, 0.5 * count(*) FILTER (WHERE NOT EXISTS (
        SELECT 1 FROM busy b WHERE b.driver_id = p.driver_id AND b.s <= p.ping_ts AND p.ping_ts < b.e)) AS idle_minutes
    FROM pings p WHERE p.driver_id IS NOT NULL GROUP BY ALL
)
SELECT driver_id, day AS activity_date, coalesce(busy_minutes, 0.0) AS busy_minutes, CAST(coalesce(idle_minutes, 0) AS DOUBLE) AS idle_minutes,
    coalesce(n, 0) AS max_parallel_orders,
    coalesce(busy_minutes, 0.0) / (coalesce(busy_minutes, 0.0) + coalesce(idle_minutes, 0)) AS utilization
FROM lengths FULL JOIN idle USING (driver_id, day) LEFT JOIN parallel USING (driver_id, day)
