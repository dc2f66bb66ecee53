"""Readers for the landed inputs and writers for the published tables."""

from courierlake.sources.files import (
    read_gps_json,
    read_order_export,
    read_settlement_csv,
    read_vendor_sheet_csv,
    with_line_numbers,
)
from courierlake.sources.sinks import (
    publish_table,
    table_exists,
    write_partitions,
)
from courierlake.sources.tables import Tables

__all__ = [
    "Tables",
    "publish_table",
    "read_gps_json",
    "read_order_export",
    "read_settlement_csv",
    "read_vendor_sheet_csv",
    "table_exists",
    "with_line_numbers",
    "write_partitions",
]
