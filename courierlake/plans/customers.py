"""Jobs on customers: the customer dimension, retention and activation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlake.operators import dimensions, questions
from courierlake.plans.common import Staged


def _dim_customer(s: Staged) -> DataFrame:
    return dimensions.dim_customer(s.t.customer_profiles, s.t.order_snapshot)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dim_customer(Staged(spark, tables_dir))


def month1_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Staged(spark, tables_dir)
    return questions.month1_retention(_dim_customer(s), s.t.order_snapshot)


def time_to_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return questions.time_to_first_order(_dim_customer(Staged(spark, tables_dir)))
