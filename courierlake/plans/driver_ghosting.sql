WITH {{typed_pings}}, {{ghosting}}
SELECT order_id, driver_id, accepted_ts, ping_count, first_ping_ts, last_ping_ts, movement_meters, ghosting_status,
    CASE WHEN ghosting_status = 'NO_ACCEPTED_EVENT' THEN NULL ELSE ghosting_status <> 'MOVED' END AS is_ghosting_candidate
FROM ghosting
