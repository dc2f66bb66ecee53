WITH e AS (
    SELECT order_id, upper(trim(status, ' ')) AS status, min(status_ts) AS entered_at
    FROM status_audit WHERE status_ts IS NOT NULL GROUP BY ALL
)
SELECT order_id, status, entered_at, lead(status) OVER w AS next_status,
    (epoch_us(lead(entered_at) OVER w) - epoch_us(entered_at)) / 60000000.0 AS minutes_in_status
FROM e WINDOW w AS (PARTITION BY order_id ORDER BY entered_at, status)
