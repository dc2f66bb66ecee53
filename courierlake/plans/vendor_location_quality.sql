WITH {{vendor_history}},
last_active AS (
    SELECT vendor_id, arg_max(neighborhood_canonical, valid_from) AS nc FROM vendor_dim WHERE is_active GROUP BY vendor_id
),
cur AS (
    SELECT d.vendor_id, CASE WHEN d.is_active THEN d.neighborhood_canonical ELSE l.nc END AS spelling
    FROM vendor_dim d LEFT JOIN last_active l ON l.vendor_id = d.vendor_id WHERE d.is_current
),
centres AS (SELECT spelling, first(center_lat) AS clat, first(center_lon) AS clon, first(neighborhood_canonical) AS area FROM area_spellings GROUP BY spelling),
j AS (
    SELECT l.vendor_id, l.location_source, c.area, l.latitude, l.longitude, c.clat,
        CASE WHEN l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND c.clat IS NOT NULL THEN
            2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(c.clat - l.latitude) / 2), 2)
                + cos(radians(l.latitude)) * cos(radians(c.clat)) * pow(sin(radians(c.clon - l.longitude) / 2), 2)))) / 1000.0 END AS distance_km
    FROM vendor_locations l LEFT JOIN cur ON cur.vendor_id = l.vendor_id LEFT JOIN centres c ON c.spelling = cur.spelling
)
SELECT vendor_id, location_source, area, distance_km,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'MISSING' WHEN clat IS NULL THEN 'UNMAPPED_AREA'
         WHEN distance_km > 5.0 THEN 'FAR_FROM_AREA' ELSE 'OK' END AS location_status
FROM j
