WITH {{typed_pings}}
SELECT ping_id, driver_id, ping_ts, latitude, longitude, battery_level, event_date, source_file, source_row_number, ingested_at
FROM pings
