WITH k AS (SELECT source_file, source_row_number, vendor_id,
                  lower(regexp_replace(coalesce(trim(neighborhood, ' '), ''), '[^A-Za-z0-9 ]', '', 'g')) AS spelling_key
           FROM vendor_sheet)
SELECT k.source_file, k.source_row_number, k.vendor_id, k.spelling_key, a.geo_area_id, a.neighborhood_canonical AS area_name,
    a.city, a.region, a.geo_area_id IS NOT NULL AS is_mapped
FROM k LEFT JOIN area_spellings a ON a.spelling = k.spelling_key
