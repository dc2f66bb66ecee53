SELECT order_id, driver_id, assignment_attempt, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT order_id, driver_id, assignment_attempt, assigned_ts, accepted_ts, rejected_ts, pickup_arrival_ts, dropoff_ts, count(*) AS n
      FROM assignment_attempts GROUP BY ALL)
GROUP BY order_id, driver_id, assignment_attempt HAVING sum(n) > 1
