WITH a AS (
    SELECT order_id, count(*) AS audit_rows,
        min(CASE WHEN s = 'PLACED' THEN status_ts END) AS audit_placed_ts,
        min(CASE WHEN s = 'ACCEPTED' THEN status_ts END) AS audit_accepted_ts,
        min(CASE WHEN s = 'COOKING' THEN status_ts END) AS audit_cooking_ts,
        min(CASE WHEN s = 'READY' THEN status_ts END) AS audit_ready_ts,
        min(CASE WHEN s = 'ARRIVED_AT_VENDOR' THEN status_ts END) AS audit_arrived_at_vendor_ts,
        min(CASE WHEN s = 'PICKED_UP' THEN status_ts END) AS audit_picked_up_ts,
        min(CASE WHEN s = 'DELIVERED' THEN status_ts END) AS audit_delivered_ts,
        min(CASE WHEN s = 'CANCELLED' THEN status_ts END) AS audit_cancelled_ts
    FROM (SELECT order_id, upper(trim(status, ' ')) AS s, status_ts FROM status_audit WHERE status_ts IS NOT NULL)
    GROUP BY order_id
)
SELECT o.order_id, coalesce(a.audit_rows, 0) AS audit_rows,
    a.audit_placed_ts, a.audit_accepted_ts, a.audit_cooking_ts, a.audit_ready_ts, a.audit_arrived_at_vendor_ts,
    a.audit_picked_up_ts, a.audit_delivered_ts, a.audit_cancelled_ts,
    o.created_at AS export_placed_ts, o.accepted_at AS export_accepted_ts, o.arrived_at_vendor_at AS export_arrived_at_vendor_ts,
    o.picked_up_at AS export_picked_up_ts, o.delivered_at AS export_delivered_ts, o.cancelled_at AS export_cancelled_ts,
    CAST((a.audit_placed_ts IS DISTINCT FROM o.created_at)::INT + (a.audit_accepted_ts IS DISTINCT FROM o.accepted_at)::INT
       + (a.audit_arrived_at_vendor_ts IS DISTINCT FROM o.arrived_at_vendor_at)::INT + (a.audit_picked_up_ts IS DISTINCT FROM o.picked_up_at)::INT
       + (a.audit_delivered_ts IS DISTINCT FROM o.delivered_at)::INT + (a.audit_cancelled_ts IS DISTINCT FROM o.cancelled_at)::INT AS INTEGER) AS milestones_differing
FROM order_snapshot o LEFT JOIN a ON a.order_id = o.order_id
WHERE o.order_id IS NOT NULL
