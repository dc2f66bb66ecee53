WITH {{settlement_fact}},
j AS (SELECT r.*, c.settlement_date AS d, c.gross_amount AS g, c.processor_fee AS f, c.net_amount AS n
      FROM settlement_lines_raw r JOIN settle_clean c USING (source_file, source_row_number))
SELECT source_file, source_row_number, 'settlement_date' AS field, settlement_date AS raw_value FROM j
    WHERE nullif(trim(settlement_date, ' '), '') IS NOT NULL AND d IS NULL
UNION ALL SELECT source_file, source_row_number, 'amount_gross', amount_gross FROM j
    WHERE nullif(trim(amount_gross, ' '), '') IS NOT NULL AND g IS NULL
UNION ALL SELECT source_file, source_row_number, 'processor_fee', processor_fee FROM j
    WHERE nullif(trim(processor_fee, ' '), '') IS NOT NULL AND f IS NULL
UNION ALL SELECT source_file, source_row_number, 'amount_net', amount_net FROM j
    WHERE nullif(trim(amount_net, ' '), '') IS NOT NULL AND n IS NULL
UNION ALL SELECT source_file, source_row_number, 'amount_sign', raw FROM (
    SELECT source_file, source_row_number, unnest([amount_gross, processor_fee, amount_net]) AS raw, unnest([g, f, n]) AS number FROM j)
    WHERE contains(raw, '(') AND contains(raw, ')') AND number >= 0
