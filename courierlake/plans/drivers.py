"""Jobs on driver behaviour, supply and dispatch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from courierlake.operators import assignments, churn, drivers, questions, routes, utilization
from courierlake.plans.common import AS_OF, FIRST_WEEK, LAST_WEEK, Staged


def driver_ghosting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Staged(spark, tables_dir).ghosting


def driver_behavior_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Staged(spark, tables_dir).weekly.select(
        "driver_id",
        "week_start_date",
        "active_hours",
        "total_pings",
        "orders_with_accepted_event",
        "ghosted_orders",
        "ghosting_rate",
        "driver_week_status",
    )


def driver_week_roster_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return drivers.roster_scorecard(s.t.driver_roster, s.weekly, FIRST_WEEK, LAST_WEEK)


def repeat_ghosting_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.repeat_ghosting_drivers(Staged(spark, tables_dir).weekly)


def dim_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return drivers.dim_driver(s.t.driver_roster, s.availability, s.t.area_spellings, AS_OF)


def approx_active_drivers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return drivers.approx_active_drivers(s.pings, s.t.driver_roster, s.t.area_spellings)


def ghosting_toward_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return drivers.ghosting_toward_pickup(s.order_fact, s.t.status_audit, s.pings, s.t.vendor_locations)


def driver_supply_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return drivers.supply_by_area(s.pings, s.t.area_spellings)


def driver_area_clustering(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """k zones learnt from driver positions (k-means), with hourly supply
    per zone: hour_ts, zone_id, zone centre and active drivers."""
    supply, _ = drivers.cluster_zones(Staged(spark, tables_dir).pings, k=k)
    return supply.select("hour_ts", "zone_id", "zone_center_lat", "zone_center_lon", "active_drivers")


def fact_driver_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return assignments.fact_driver_assignment(s.t.assignment_attempts, s.pings)


def acceptance_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignments.acceptance_rate(assignments.offers(Staged(spark, tables_dir).t.assignment_attempts))


def assignment_ghosting_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return assignments.assignment_ghosting_rate(assignments.fact_driver_assignment(s.t.assignment_attempts, s.pings))


def avg_time_to_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assignments.avg_time_to_accept(assignments.offers(Staged(spark, tables_dir).t.assignment_attempts))


def assignment_log_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dispatch-log offers logged more than once."""
    return assignments.log_repeats(Staged(spark, tables_dir).t.assignment_attempts)


def driver_utilization_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy and idle minutes per driver and day, and orders carried at once."""
    s = Staged(spark, tables_dir)
    return utilization.utilization_daily(assignments.offers(s.t.assignment_attempts), s.pings)


def delivery_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The way each order took from pick-up to drop-off."""
    s = Staged(spark, tables_dir)
    return routes.delivery_routes(s.t.order_snapshot.filter("order_id is not null"), s.pings)


def traffic_speed_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast deliveries moved, per hour and area."""
    s = Staged(spark, tables_dir)
    return routes.traffic_speed_hourly(s.t.order_snapshot, s.pings, s.t.area_spellings)


def driver_first_month_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-month work, waiting and pay of new drivers, and whether they left."""
    s = Staged(spark, tables_dir)
    return churn.first_month(
        s.t.driver_roster,
        s.availability,
        assignments.offers(s.t.assignment_attempts),
        s.stage_durations,
        s.t.driver_payouts,
        FIRST_WEEK,
        # Later starters have no full month after their first.
        AS_OF - dt.timedelta(days=60),
    )


def driver_churn_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers who left after their first month against those who stayed."""
    return churn.leavers_and_stayers(driver_first_month_churn(spark, tables_dir))
