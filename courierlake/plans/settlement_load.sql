WITH {{settlement_fact}}
SELECT settlement_line_id, settlement_date, reference_raw, reference_clean, transaction_id, transaction_type, currency,
    gross_amount, processor_fee, net_amount, is_refund, order_id, match_status, match_confidence, app_total_amount,
    CAST(CASE WHEN order_id IS NOT NULL AND NOT is_refund THEN app_total_amount - gross_amount END AS DECIMAL(18,4)) AS gross_discrepancy_amount,
    CAST(CASE WHEN order_id IS NOT NULL AND NOT is_refund THEN app_total_amount - net_amount END AS DECIMAL(18,4)) AS net_discrepancy_amount,
    source_file, source_row_number, ingested_at
FROM settle_fact
