WITH {{typed_pings}}
SELECT hour_ts, driver_id, ping_count, first_ping_ts, last_ping_ts, is_active_in_hour FROM availability
