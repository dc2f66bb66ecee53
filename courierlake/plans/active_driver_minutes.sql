WITH {{typed_pings}}
SELECT driver_id, event_date, count(*) AS pings, CAST(count(*) * 0.5 AS DOUBLE) AS active_minutes FROM pings GROUP BY ALL
