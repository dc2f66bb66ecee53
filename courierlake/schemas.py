"""Declared schemas of the raw inputs.

Dirty fields are read as text and typed by the staging operators, so a bad
value never aborts a load. No schema is ever inferred.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
COORD = DecimalType(18, 15)
BATTERY = DecimalType(9, 4)
RATE = DecimalType(9, 6)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINEAGE = [
    ("source_file", StringType()),
    ("source_row_number", LongType()),
    ("ingested_at", TimestampType()),
]

ORDER_SNAPSHOT = _struct(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("vendor_id", LongType()),
    ("driver_id", LongType()),
    ("created_at", TimestampType()),
    ("delivered_at", TimestampType()),
    ("cancelled_at", TimestampType()),
    ("status", StringType()),
    ("subtotal_amount", MONEY),
    ("delivery_fee", MONEY),
    ("small_order_surcharge", MONEY),
    ("discount_amount", MONEY),
    ("surge_fee_amount", MONEY),
    ("order_details", StringType()),
    ("accepted_at", TimestampType()),
    ("arrived_at_vendor_at", TimestampType()),
    ("picked_up_at", TimestampType()),
    ("dropoff_area", StringType()),
)

STATUS_AUDIT = _struct(
    ("order_id", LongType()),
    ("status", StringType()),
    ("status_ts", TimestampType()),
    ("ingested_at", TimestampType()),
    ("source_file", StringType()),
)

GPS_PINGS_RAW = _struct(
    ("driver_id", LongType()),
    ("ping_ts", StringType()),
    ("latitude", StringType()),
    ("longitude", StringType()),
    ("battery_level", StringType()),
    *LINEAGE,
)

SETTLEMENT_LINES_RAW = _struct(
    ("settlement_date", StringType()),
    ("reference_id", StringType()),
    ("transaction_id", StringType()),
    ("transaction_type", StringType()),
    ("currency", StringType()),
    ("amount_gross", StringType()),
    ("processor_fee", StringType()),
    ("amount_net", StringType()),
    ("original_reference", StringType()),
    *LINEAGE,
)

VENDOR_SHEET = _struct(
    ("vendor_id", LongType()),
    ("vendor_name", StringType()),
    ("cuisine_type", StringType()),
    ("commission_rate", StringType()),
    ("neighborhood", StringType()),
    ("updated_at", TimestampType()),
    *LINEAGE,
)

VENDOR_LOCATIONS = _struct(
    ("vendor_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("location_source", StringType()),
)

CUSTOMER_PROFILES = _struct(
    ("customer_id", LongType()),
    ("created_at", TimestampType()),
    ("acquisition_channel", StringType()),
    ("acquisition_campaign", StringType()),
    ("is_test_user", BooleanType()),
)

DRIVER_ROSTER = _struct(
    ("driver_id", LongType()),
    ("onboarding_date", DateType()),
    ("vehicle_type", StringType()),
    ("home_area", StringType()),
)

AREA_SPELLINGS = _struct(
    ("spelling", StringType()),
    ("geo_area_id", LongType()),
    ("neighborhood_canonical", StringType()),
    ("city", StringType()),
    ("region", StringType()),
    ("center_lat", DoubleType()),
    ("center_lon", DoubleType()),
)

ASSIGNMENT_ATTEMPTS = _struct(
    ("order_id", LongType()),
    ("driver_id", LongType()),
    ("assignment_attempt", IntegerType()),
    ("assigned_ts", TimestampType()),
    ("accepted_ts", TimestampType()),
    ("rejected_ts", TimestampType()),
    ("pickup_arrival_ts", TimestampType()),
    ("dropoff_ts", TimestampType()),
)

DRIVER_PAYOUTS = _struct(
    ("payout_id", LongType()),
    ("driver_id", LongType()),
    ("order_id", LongType()),
    ("payout_type", StringType()),
    ("amount", MONEY),
    ("paid_at", TimestampType()),
)

VENDOR_CLAWBACKS = _struct(
    ("clawback_id", LongType()),
    ("vendor_id", LongType()),
    ("order_id", LongType()),
    ("refund_transaction_id", StringType()),
    ("amount", MONEY),
    ("recovered_at", TimestampType()),
)

# Previous state of the type-2 vendor dimension.
DIM_VENDOR = _struct(
    ("vendor_sk", LongType()),
    ("vendor_id", LongType()),
    ("vendor_name", StringType()),
    ("cuisine_type", StringType()),
    ("commission_rate_decimal", RATE),
    ("neighborhood_raw", StringType()),
    ("neighborhood_canonical", StringType()),
    ("valid_from", TimestampType()),
    ("valid_to", TimestampType()),
    ("is_current", BooleanType()),
    ("is_active", BooleanType()),
    ("change_type", StringType()),
    ("source_row_hash", StringType()),
)

RAW_TABLES = {
    "order_snapshot": ORDER_SNAPSHOT,
    "status_audit": STATUS_AUDIT,
    "gps_pings_raw": GPS_PINGS_RAW,
    "settlement_lines_raw": SETTLEMENT_LINES_RAW,
    "vendor_sheet": VENDOR_SHEET,
    "vendor_locations": VENDOR_LOCATIONS,
    "customer_profiles": CUSTOMER_PROFILES,
    "driver_roster": DRIVER_ROSTER,
    "area_spellings": AREA_SPELLINGS,
    "assignment_attempts": ASSIGNMENT_ATTEMPTS,
    "driver_payouts": DRIVER_PAYOUTS,
    "vendor_clawbacks": VENDOR_CLAWBACKS,
}
