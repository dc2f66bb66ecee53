WITH {{vendor_history}}, {{fulfillment}}, {{typed_pings}},
demand AS (
    SELECT date_trunc('hour', placed_ts) AS hour_ts, neighborhood_canonical, count(*) AS orders_placed,
        count(*) FILTER (WHERE is_late_delivery_45m) AS late_orders
    FROM ops GROUP BY ALL
),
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
nearest AS (SELECT hour_ts, driver_id, arg_min(name, struct_pack(d := dist, g := geo_area_id)) AS area FROM d GROUP BY ALL),
supply AS (SELECT hour_ts, area, count(DISTINCT driver_id) AS n FROM nearest GROUP BY ALL),
j AS (
    SELECT dm.*, coalesce(s.n, 0) AS active_drivers
    FROM demand dm
    LEFT JOIN area_spellings a ON a.spelling = dm.neighborhood_canonical
    LEFT JOIN supply s ON s.hour_ts = dm.hour_ts AND s.area = a.neighborhood_canonical
)
SELECT hour_ts, neighborhood_canonical, orders_placed, late_orders, active_drivers,
    CASE WHEN active_drivers > 0 THEN orders_placed / active_drivers END AS orders_per_active_driver,
    CASE WHEN orders_placed < 5 THEN 'LOW_VOLUME' WHEN active_drivers = 0 THEN 'NO_SUPPLY'
         WHEN late_orders * 10 >= orders_placed * 3 THEN 'SERVICE_DEGRADED'
         WHEN orders_placed >= 2 * active_drivers THEN 'DRIVER_SCARCITY' ELSE 'NORMAL' END AS surge_signal
FROM j
