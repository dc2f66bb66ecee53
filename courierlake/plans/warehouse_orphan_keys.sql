WITH {{typed_pings}}, {{assignments}}, {{settlement_fact}},
facts AS (
    SELECT 'order_snapshot_load' AS fact_table, 'customer_id' AS key_column, 'dim_customer' AS parent_table, customer_id AS k,
        customer_id IN (SELECT customer_id FROM customer_profiles) AS found FROM order_snapshot
    UNION ALL SELECT 'order_snapshot_load', 'vendor_id', 'vendor_dimension_sync', vendor_id,
        vendor_id IN (SELECT vendor_id FROM vendor_sheet WHERE vendor_id IS NOT NULL) FROM order_snapshot
    UNION ALL SELECT 'order_snapshot_load', 'driver_id', 'dim_driver', driver_id, driver_id IN (SELECT driver_id FROM driver_roster) FROM order_snapshot
    UNION ALL SELECT 'audit_status_events', 'order_id', 'order_snapshot_load', order_id, order_id IN (SELECT order_id FROM order_snapshot) FROM status_audit
    UNION ALL SELECT 'fact_driver_assignment', 'order_id', 'order_snapshot_load', order_id, order_id IN (SELECT order_id FROM order_snapshot) FROM fact_assign
    UNION ALL SELECT 'fact_driver_assignment', 'driver_id', 'dim_driver', driver_id, driver_id IN (SELECT driver_id FROM driver_roster) FROM fact_assign
    UNION ALL SELECT 'gps_ping_load', 'driver_id', 'dim_driver', driver_id, driver_id IN (SELECT driver_id FROM driver_roster) FROM pings
    UNION ALL SELECT 'settlement_load', 'order_id', 'order_snapshot_load', order_id, order_id IN (SELECT order_id FROM order_snapshot) FROM settle_fact
)
SELECT fact_table, key_column, parent_table, count(*) AS fact_rows, count(*) FILTER (WHERE k IS NULL) AS null_keys,
    count(*) FILTER (WHERE k IS NOT NULL AND NOT found) AS orphan_rows, count(DISTINCT k) FILTER (WHERE NOT found) AS orphan_keys
FROM facts GROUP BY ALL
