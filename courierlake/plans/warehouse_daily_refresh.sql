WITH {{typed_pings}}, {{ghosting}}, {{settlement_fact}}, {{vendor_history}}, {{fulfillment}},
a AS (SELECT driver_id, CAST(date_trunc('week', hour_ts) AS DATE) AS w FROM availability GROUP BY ALL),
g AS (SELECT driver_id, CAST(date_trunc('week', accepted_ts) AS DATE) AS w FROM ghosting GROUP BY ALL),
weekly AS (SELECT * FROM a FULL OUTER JOIN g ON a.driver_id IS NOT DISTINCT FROM g.driver_id AND a.w IS NOT DISTINCT FROM g.w)
SELECT 'order_snapshot_load' AS table_name, (SELECT count(*) FROM order_snapshot WHERE order_id IS NOT NULL) AS row_count
UNION ALL SELECT 'audit_status_events', (SELECT count(*) FROM status_audit)
UNION ALL SELECT 'vendor_dimension_sync', (SELECT count(*) FROM vendor_dim)
UNION ALL SELECT 'gps_ping_load', (SELECT count(*) FROM pings)
UNION ALL SELECT 'settlement_load', (SELECT count(*) FROM settle_fact)
UNION ALL SELECT 'driver_availability_hourly', (SELECT count(*) FROM availability)
UNION ALL SELECT 'driver_ghosting', (SELECT count(*) FROM ghosting)
UNION ALL SELECT 'driver_behavior_weekly', (SELECT count(*) FROM weekly)
UNION ALL SELECT 'ops_fulfillment', (SELECT count(*) FROM ops)
UNION ALL SELECT 'order_profitability', (SELECT count(*) FROM order_snapshot WHERE order_id IS NOT NULL)
UNION ALL SELECT 'pricing_signals_hourly', (SELECT count(*) FROM (SELECT DISTINCT date_trunc('hour', placed_ts), neighborhood_canonical FROM ops))
