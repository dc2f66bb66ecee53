WITH {{settlement_fact}}
SELECT settlement_date, reference_raw, reference_clean, transaction_id, transaction_type, currency,
    gross_amount_text, processor_fee_text, net_amount_text, gross_amount, processor_fee, net_amount, is_refund,
    settlement_line_id, source_file, source_row_number, ingested_at
FROM settle_clean
