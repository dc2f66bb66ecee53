WITH {{settlement_fact}},
charges AS (
    SELECT transaction_id AS txn, arg_min(struct_pack(t := transaction_id, o := order_id),
                                          struct_pack(a := ingested_at IS NULL, b := ingested_at, c := source_file IS NULL, d := source_file)) AS ch
    FROM settle_fact WHERE NOT is_refund AND transaction_id IS NOT NULL GROUP BY transaction_id
),
refunds AS (
    SELECT f.*, nullif(trim(r.original_reference, ' '), '') AS orig
    FROM settle_fact f JOIN settlement_lines_raw r USING (source_file, source_row_number)
    WHERE f.is_refund
)
SELECT r.settlement_line_id, r.source_file, r.source_row_number, r.net_amount, c.ch.t AS charge_transaction_id,
    coalesce(r.order_id, c.ch.o) AS linked_order_id,
    CASE WHEN r.order_id IS NOT NULL THEN 'REFERENCE' WHEN c.ch.o IS NOT NULL THEN 'ORIGINAL_TRANSACTION' ELSE 'UNLINKED' END AS link_method
FROM refunds r LEFT JOIN charges c ON c.txn = r.orig
