WITH m AS (
    SELECT *, CASE lower(regexp_replace(trim(regexp_replace(commission_rate, '-', ' ', 'g'), ' '), ' +', ' ', 'g'))
        WHEN 'fifteen' THEN '15' WHEN 'eighteen' THEN '18' WHEN 'twenty' THEN '20'
        WHEN 'twenty two' THEN '22' WHEN 'twenty five' THEN '25' END AS w
    FROM vendor_sheet
), r AS (SELECT *, coalesce(w, commission_rate) AS res FROM m)
SELECT source_file, source_row_number, vendor_id, commission_rate, res AS commission_rate_resolved,
    CAST(CASE
        WHEN trim(res, ' ') IS NULL OR trim(res, ' ') = '' THEN NULL
        WHEN contains(trim(res, ' '), '%') THEN try_cast(trim(replace(trim(res, ' '), '%', ''), ' ') AS DECIMAL(24,8)) / 100
        WHEN regexp_full_match(trim(res, ' '), '[0-9]+(\.[0-9]+)?') THEN
            CASE WHEN CAST(trim(res, ' ') AS DECIMAL(24,8)) > 1 THEN CAST(trim(res, ' ') AS DECIMAL(24,8)) / 100 ELSE CAST(trim(res, ' ') AS DECIMAL(24,8)) END
        END AS DECIMAL(9,6)) AS commission_rate_decimal,
    w IS NOT NULL AS was_word
FROM r
