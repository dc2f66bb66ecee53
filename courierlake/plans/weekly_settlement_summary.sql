WITH {{settlement_fact}},
sig AS (
    SELECT f.settlement_date, count(*) AS lines, count(DISTINCT f.source_file) AS files
    FROM settle_fact f JOIN settlement_lines_raw r USING (source_file, source_row_number)
    GROUP BY r.settlement_date, f.settlement_date, f.reference_raw, f.transaction_id, f.gross_amount_text, f.processor_fee_text, f.net_amount_text
),
rep AS (SELECT settlement_date, sum(lines) AS repeated_lines FROM sig WHERE files > 1 GROUP BY settlement_date)
SELECT s.settlement_date, s.files, s.lines, s.gross, s.fees, s.net, s.refund_net, s.unmatched_net,
    CAST(coalesce(rep.repeated_lines, 0) AS BIGINT) AS repeated_lines
FROM (
    SELECT settlement_date, count(DISTINCT source_file) AS files, count(*) AS lines,
        CAST(sum(gross_amount) AS DECIMAL(18,4)) AS gross, CAST(sum(processor_fee) AS DECIMAL(18,4)) AS fees,
        CAST(sum(net_amount) AS DECIMAL(18,4)) AS net,
        CAST(sum(CASE WHEN is_refund THEN net_amount END) AS DECIMAL(18,4)) AS refund_net,
        CAST(sum(CASE WHEN order_id IS NULL THEN net_amount END) AS DECIMAL(18,4)) AS unmatched_net
    FROM settle_fact GROUP BY settlement_date) s
LEFT JOIN rep ON rep.settlement_date IS NOT DISTINCT FROM s.settlement_date
