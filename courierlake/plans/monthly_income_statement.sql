WITH {{settlement_fact}}, {{vendor_history}},
repeats AS (
    SELECT source_file, source_row_number, row_number() OVER (
        PARTITION BY settlement_date, reference_id, transaction_id, transaction_type, currency, amount_gross, processor_fee, amount_net,
            original_reference, source_row_number ORDER BY ingested_at, source_file) AS r
    FROM settlement_lines_raw
),
sold AS (
    SELECT o.*, v.commission_rate_decimal AS rate FROM order_snapshot o
    LEFT JOIN vendor_dim v ON v.vendor_id = o.vendor_id AND v.valid_from <= o.created_at AND (v.valid_to IS NULL OR o.created_at < v.valid_to)
    WHERE o.delivered_at IS NOT NULL AND o.cancelled_at IS NULL
),
money AS (
    SELECT created_at AS moment, round(subtotal_amount * rate, 4) AS commission,
        coalesce(delivery_fee, 0) + coalesce(small_order_surcharge, 0) + coalesce(surge_fee_amount, 0) AS fees, discount_amount AS discount,
        0 AS pay, 0 AS processor, 0 AS refund, 0 AS back FROM sold
    UNION ALL SELECT paid_at, 0, 0, 0, amount, 0, 0, 0 FROM driver_payouts
    UNION ALL SELECT coalesce(c.settlement_date, c.ingested_at), 0, 0, 0, 0, c.processor_fee, CASE WHEN c.is_refund THEN c.net_amount END, 0
        FROM settle_clean c JOIN repeats USING (source_file, source_row_number) WHERE r = 1
    UNION ALL SELECT recovered_at, 0, 0, 0, 0, 0, 0, amount FROM (SELECT DISTINCT * EXCLUDE (clawback_id) FROM vendor_clawbacks)
),
months AS (
    SELECT CAST(date_trunc('month', moment) AS DATE) AS month, coalesce(sum(commission), 0) AS commission, coalesce(sum(fees), 0) AS customer_fees,
        coalesce(sum(discount), 0) AS discounts, coalesce(sum(pay), 0) AS driver_pay, coalesce(sum(processor), 0) AS processor_fees,
        abs(coalesce(sum(refund), 0)) AS refunds, coalesce(sum(back), 0) AS clawbacks
    FROM money GROUP BY 1
)
SELECT *, commission + customer_fees + clawbacks - discounts - driver_pay - processor_fees - refunds AS result FROM months
