WITH d AS (SELECT DISTINCT order_id, driver_id, assignment_attempt, assigned_ts, accepted_ts, rejected_ts, pickup_arrival_ts, dropoff_ts FROM assignment_attempts),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, driver_id, assignment_attempt
        ORDER BY assigned_ts DESC NULLS LAST, accepted_ts IS NULL, accepted_ts DESC NULLS LAST, rejected_ts DESC NULLS LAST,
                 pickup_arrival_ts DESC NULLS LAST, dropoff_ts DESC NULLS LAST) AS r FROM d) WHERE r = 1
)
SELECT driver_id, count(*) AS offers, count(accepted_ts) AS accepted,
    count(*) FILTER (WHERE accepted_ts IS NULL AND rejected_ts IS NOT NULL) AS rejected,
    count(*) FILTER (WHERE accepted_ts IS NULL AND rejected_ts IS NULL) AS expired,
    count(accepted_ts) / count(*) AS acceptance_rate
FROM o GROUP BY driver_id
