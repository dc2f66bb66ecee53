WITH {{vendor_history}}
SELECT vendor_sk, vendor_id, vendor_name, cuisine_type, commission_rate_decimal, neighborhood_raw, neighborhood_canonical,
    valid_from, valid_to, is_current, is_active, change_type, source_row_hash
FROM vendor_dim
