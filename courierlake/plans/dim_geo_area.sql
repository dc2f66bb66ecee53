SELECT geo_area_id, first(neighborhood_canonical) AS neighborhood_canonical, first(city) AS city, first(region) AS region,
    first(center_lat) AS center_lat, first(center_lon) AS center_lon, count(*) AS spellings
FROM area_spellings GROUP BY geo_area_id
