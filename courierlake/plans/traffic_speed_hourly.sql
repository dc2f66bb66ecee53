WITH {{typed_pings}},
p AS (
    SELECT driver_id, ping_ts, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon,
        lead(ping_ts) OVER w AS t2, CAST(lead(latitude) OVER w AS DOUBLE) AS lat2, CAST(lead(longitude) OVER w AS DOUBLE) AS lon2
    FROM pings WHERE driver_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    WINDOW w AS (PARTITION BY driver_id ORDER BY ping_ts, latitude, longitude)
),
s AS (
    SELECT *, 3600000.0 * 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(lat2 - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)))) / (epoch_us(t2) - epoch_us(ping_ts)) AS speed
    FROM p WHERE epoch_us(t2) - epoch_us(ping_ts) BETWEEN 1 AND 120000000 AND EXISTS (
        SELECT 1 FROM order_snapshot o WHERE o.driver_id = p.driver_id AND o.picked_up_at <= p.ping_ts AND p.t2 <= o.delivered_at)
),
centres AS (SELECT geo_area_id, first(neighborhood_canonical) AS name, first(center_lat) AS clat, first(center_lon) AS clon FROM area_spellings GROUP BY 1),
placed AS (
    SELECT s.driver_id, s.ping_ts, s.lat, s.lon, s.t2, s.speed, arg_min(c.name, struct_pack(
        d := 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(c.clat - s.lat) / 2), 2)
            + cos(radians(s.lat)) * cos(radians(c.clat)) * pow(sin(radians(c.clon - s.lon) / 2), 2)))), g := c.geo_area_id)) AS area
    FROM s, centres c GROUP BY ALL
),
usual AS (SELECT area, hour(ping_ts) AS h, median(speed) AS usual FROM placed GROUP BY ALL)
SELECT date_trunc('hour', ping_ts) AS hour_ts, placed.area AS neighborhood_canonical, count(*) AS steps, count(DISTINCT driver_id) AS drivers,
    median(speed) AS speed_kmh, first(usual.usual) AS usual_speed_kmh
FROM placed JOIN usual ON usual.area = placed.area AND usual.h = hour(placed.ping_ts) GROUP BY 1, 2
