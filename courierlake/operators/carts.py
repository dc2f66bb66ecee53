"""Layouts of the JSON carts, found in the carts themselves.

The known layouts are read by ``operators.orders``; this report shows when the
app adds or renames a field. A cart can nest to any depth, which column
expressions cannot follow, so one small Python function lists the paths of each
cart over Arrow batches. Everything else is counted by Spark."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from courierlake.session import ensure_checkpoint_dir


class _Object(list):
    """The pairs of a JSON object; repeated keys are all kept."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers are only told from other values, so all are read the same way.
_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=float, parse_float=float, parse_constant=_no_constant)
_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "array", _Object: "object"}


def cart_paths(text: str | None) -> set[tuple[str, str]] | None:
    """(path, type) pairs in one cart; None unless it is a valid JSON object."""
    try:
        cart = _DECODER.decode((text or "").strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    if type(cart) is not _Object:
        return None
    found, left = set(), [(None, cart)]
    while left:
        path, value = left.pop()
        if path is not None:
            found.add((path, _TYPES[type(value)]))
        if type(value) is _Object:
            left += [(key if path is None else f"{path}.{key}", inner) for key, inner in value]
        elif type(value) is list:
            left += [(f"{path}[]", inner) for inner in value]
    return found


@F.arrow_udf(ArrayType(StructType([StructField("path", StringType()), StructField("value_type", StringType())])))
def _paths(texts: pa.Array) -> pa.Array:
    # Halves of surrogate pairs, which JSON can spell but UTF-8 cannot, become '?'.
    utf8 = lambda s: s.encode("utf-8", "replace").decode()
    found = map(cart_paths, texts.to_pylist())
    rows = [None if f is None else [{"path": utf8(p), "value_type": t} for p, t in f] for f in found]
    return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("value_type", pa.string())])))


def cart_layouts(orders: DataFrame) -> DataFrame:
    """One row per path and type of value that any cart has: in how many orders,
    on which days first and last, and the share of all readable carts. Paths
    join keys by '.'; elements of an array add '[]'."""
    read = orders.select(F.to_date("created_at").alias("_day"), _paths("order_details").alias("_found")).filter("_found is not null")
    # The pair without a path stands for the cart itself.
    pairs = F.concat("_found", F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit("object").alias("value_type"))))
    ensure_checkpoint_dir(orders.sparkSession)
    counted = (
        read.select("_day", F.inline(pairs))
        .groupBy("path", "value_type")
        .agg(F.count(F.lit(1)).alias("orders"), F.min("_day").alias("first_day"), F.max("_day").alias("last_day"))
        .checkpoint()  # a few rows, read twice below
    )
    total = counted.filter("path is null").select("orders").scalar()
    return counted.filter("path is not null").withColumn("order_share", F.col("orders") / total)
