WITH {{vendor_history}},
w AS (
    SELECT source_file, source_row_number, CASE lower(regexp_replace(trim(regexp_replace(commission_rate, '-', ' ', 'g'), ' '), ' +', ' ', 'g'))
        WHEN 'fifteen' THEN '15' WHEN 'eighteen' THEN '18' WHEN 'twenty' THEN '20'
        WHEN 'twenty two' THEN '22' WHEN 'twenty five' THEN '25' END AS word
    FROM vendor_sheet
)
SELECT v.source_file, v.source_row_number, v.vendor_id, v.commission_rate, w.word IS NOT NULL AS resolvable_as_word
FROM vendor_sheet v JOIN sheet_clean c USING (source_file, source_row_number) JOIN w USING (source_file, source_row_number)
WHERE trim(v.commission_rate, ' ') <> '' AND (c.commission_rate_decimal IS NULL OR c.commission_rate_decimal > 1)
