WITH u AS (SELECT neighborhood AS t FROM vendor_sheet UNION ALL SELECT dropoff_area FROM order_snapshot UNION ALL SELECT home_area FROM driver_roster),
k AS (SELECT lower(regexp_replace(coalesce(trim(t, ' '), ''), '[^A-Za-z0-9 ]', '', 'g')) AS spelling_key, count(*) AS uses FROM u GROUP BY 1),
d AS (SELECT k.*, levenshtein(spelling_key, spelling) AS d, a.geo_area_id, a.neighborhood_canonical
      FROM k, area_spellings a WHERE spelling_key <> '' AND spelling_key NOT IN (SELECT spelling FROM area_spellings)),
m AS (SELECT *, min(d) OVER (PARTITION BY spelling_key) AS least FROM d)
SELECT spelling_key, uses, least AS edit_distance,
    CASE WHEN least <= 2 AND count(DISTINCT geo_area_id) = 1 THEN min(geo_area_id) END AS geo_area_id,
    CASE WHEN least <= 2 AND count(DISTINCT geo_area_id) = 1 THEN min(neighborhood_canonical) END AS neighborhood_canonical
FROM m WHERE d = least GROUP BY spelling_key, uses, least
