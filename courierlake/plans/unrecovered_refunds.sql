WITH {{settlement_fact}},
charges AS (
    SELECT transaction_id AS txn, arg_min(order_id, struct_pack(a := ingested_at IS NULL, b := ingested_at, c := source_file IS NULL, d := source_file)) AS oid
    FROM settle_fact WHERE NOT is_refund AND transaction_id IS NOT NULL GROUP BY transaction_id
),
refunds AS (
    SELECT f.transaction_id, f.net_amount, coalesce(f.order_id, c.oid) AS linked
    FROM settle_fact f JOIN settlement_lines_raw r USING (source_file, source_row_number)
    LEFT JOIN charges c ON c.txn = nullif(trim(r.original_reference, ' '), '')
    WHERE f.is_refund
),
cb AS (
    SELECT refund_transaction_id, sum(amount) AS rec
    FROM (SELECT DISTINCT vendor_id, order_id, refund_transaction_id, amount, recovered_at FROM vendor_clawbacks)
    GROUP BY refund_transaction_id
),
per AS (
    SELECT o.vendor_id, CAST(-coalesce(r.net_amount, 0) AS DECIMAL(18,4)) AS refunded, CAST(coalesce(cb.rec, 0) AS DECIMAL(18,4)) AS rec
    FROM refunds r LEFT JOIN order_snapshot o ON o.order_id = r.linked
    LEFT JOIN cb ON cb.refund_transaction_id = r.transaction_id
)
SELECT vendor_id, count(*) AS refunds, CAST(sum(refunded) AS DECIMAL(18,4)) AS refunded_amount,
    CAST(sum(least(rec, refunded)) AS DECIMAL(18,4)) AS recovered_amount,
    CAST(sum(greatest(refunded - rec, 0)) AS DECIMAL(18,4)) AS unrecovered_amount
FROM per GROUP BY vendor_id
