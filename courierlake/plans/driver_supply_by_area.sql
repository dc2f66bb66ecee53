WITH {{typed_pings}},
pos AS (
    SELECT date_trunc('hour', ping_ts) AS hour_ts, driver_id,
        arg_max(struct_pack(lat := CAST(latitude AS DOUBLE), lon := CAST(longitude AS DOUBLE)), struct_pack(t := ping_ts, a := latitude, b := longitude)) AS p
    FROM pings
    WHERE driver_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
centres AS (SELECT geo_area_id, first(neighborhood_canonical) AS name, first(center_lat) AS clat, first(center_lon) AS clon FROM area_spellings GROUP BY 1),
d AS (
    SELECT pos.hour_ts, pos.driver_id, c.geo_area_id, c.name,
        2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(c.clat - pos.p.lat) / 2), 2)
            + cos(radians(pos.p.lat)) * cos(radians(c.clat)) * pow(sin(radians(c.clon - pos.p.lon) / 2), 2)))) AS dist
    FROM pos, centres c
),
nearest AS (SELECT hour_ts, driver_id, arg_min(name, struct_pack(d := dist, g := geo_area_id)) AS neighborhood_canonical FROM d GROUP BY ALL)
SELECT hour_ts, neighborhood_canonical, count(DISTINCT driver_id) AS active_drivers FROM nearest GROUP BY ALL
