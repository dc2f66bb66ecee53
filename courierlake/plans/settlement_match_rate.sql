WITH {{settlement_fact}}
SELECT source_file, count(*) AS lines, count(order_id) AS matched_lines,
    count(*) FILTER (WHERE match_status = 'NO_REFERENCE') AS no_reference_lines, count(order_id) / count(*) AS match_rate
FROM settle_fact GROUP BY source_file
