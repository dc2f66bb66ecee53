WITH {{typed_pings}}
SELECT source_file, source_row_number, driver_id, ping_ts, event_date, copy_rank, copies, copy_rank > 1 AS is_duplicate_flag
FROM ranked_pings
