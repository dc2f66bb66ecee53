WITH a AS (
    SELECT order_id, arg_max(s, struct_pack(t := status_ts, i := ingested_at, s := s)) AS audit_status
    FROM (SELECT order_id, upper(trim(status, ' ')) AS s, status_ts, ingested_at FROM status_audit WHERE status_ts IS NOT NULL)
    GROUP BY order_id
)
SELECT o.order_id, upper(trim(o.status, ' ')) AS export_status, a.audit_status,
    CASE WHEN a.audit_status IS NULL THEN 'NO_AUDIT' WHEN upper(trim(o.status, ' ')) = a.audit_status THEN 'MATCH'
         WHEN o.status IS NULL THEN 'EXPORT_NULL' ELSE 'MISMATCH' END AS outcome
FROM order_snapshot o LEFT JOIN a ON a.order_id = o.order_id
