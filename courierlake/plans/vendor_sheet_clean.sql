WITH {{vendor_history}}
SELECT vendor_id, vendor_name, cuisine_type, commission_rate_decimal, neighborhood_raw, neighborhood_canonical,
    source_updated_at, source_file, source_row_number, ingested_at
FROM sheet_clean
