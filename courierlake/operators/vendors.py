"""Vendor onboarding sheet: cleaning, commission words, and the type-2
vendor dimension (incremental apply of one sync, and a full rebuild from
every sync with the same result)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierlake.functions import (
    commission_rate,
    md5_id,
    plain_key,
    squash_blanks,
    surrogate_key,
    trim_to_null,
    ts_text,
)
from courierlake.operators.broadcasting import is_small
from courierlake.operators.joins import left_join_spread
from courierlake.schemas import RATE

LINEAGE = ["source_file", "source_row_number", "ingested_at"]
CLEAN_COLUMNS = [
    "vendor_id",
    "vendor_name",
    "cuisine_type",
    "commission_rate_decimal",
    "neighborhood_raw",
    "neighborhood_canonical",
    "source_updated_at",
    *LINEAGE,
]
ATTRIBUTES = [
    "vendor_name",
    "cuisine_type",
    "commission_rate_decimal",
    "neighborhood_raw",
    "neighborhood_canonical",
]
DIM_COLUMNS = [
    "vendor_sk",
    "vendor_id",
    *ATTRIBUTES,
    "valid_from",
    "valid_to",
    "is_current",
    "is_active",
    "change_type",
    "source_row_hash",
]

# Commission values the sales team writes as words, and the percentage
# each one stands for.
COMMISSION_WORDS = {
    "fifteen": 15,
    "eighteen": 18,
    "twenty": 20,
    "twenty two": 22,
    "twenty five": 25,
}


def clean_vendor_sheet(sheet: DataFrame, commission_col: str = "commission_rate") -> DataFrame:
    """One row per sheet row: trimmed name and cuisine, commission as a
    fraction, raw and key neighbourhood spelling."""
    return sheet.select(
        "vendor_id",
        trim_to_null("vendor_name").alias("vendor_name"),
        trim_to_null("cuisine_type").alias("cuisine_type"),
        commission_rate(commission_col).alias("commission_rate_decimal"),
        F.trim("neighborhood").alias("neighborhood_raw"),
        plain_key("neighborhood").alias("neighborhood_canonical"),
        F.col("updated_at").alias("source_updated_at"),
        *LINEAGE,
    )


def word_key(c) -> Column:
    """Lookup form of a commission word: trimmed, '-' as a space, runs of
    spaces collapsed, lower-case."""
    return F.lower(squash_blanks(F.regexp_replace(F.col(c) if isinstance(c, str) else c, "-", " ")))


def resolve_commission_words(sheet: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Replace commission words ('Twenty', 'twenty-five') by their number
    before cleaning; other values pass through unchanged. Adds
    ``commission_rate_resolved`` and ``was_word``."""
    mapping = mapping or COMMISSION_WORDS
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(str(v)))])
    mapped = F.element_at(lookup, word_key("commission_rate"))
    return sheet.withColumns(
        {
            "commission_rate_resolved": F.coalesce(mapped, F.col("commission_rate")),
            "was_word": mapped.isNotNull(),
        }
    )


def row_hash() -> Column:
    """Version hash over id and the cleaned attributes (a spelling-only
    edit of the neighbourhood makes a new version). NULLs hash as a
    marker so that NULL and '' differ."""
    return md5_id(
        "vendor_id",
        "vendor_name",
        "cuisine_type",
        F.col("commission_rate_decimal").cast("string"),
        "neighborhood_canonical",
        "neighborhood_raw",
        null_as="\\N",
    )


def latest_per_vendor(cleaned: DataFrame, sync_col: str = "ingested_at") -> DataFrame:
    """The row of each vendor a sync stands for: NULL ids dropped, latest
    ``updated_at`` (then highest row number) kept."""
    w = Window.partitionBy(sync_col, "vendor_id").orderBy(
        F.col("source_updated_at").desc_nulls_last(), F.col("source_row_number").desc_nulls_last()
    )
    return (
        cleaned.filter(F.col("vendor_id").isNotNull())
        .withColumn("_r", F.row_number().over(w))
        .filter("_r = 1")
        .drop("_r")
        .withColumn("source_row_hash", row_hash())
    )


def _version(df: DataFrame, valid_from: Column, change_type: Column, active: Column) -> DataFrame:
    return df.select(
        surrogate_key("vendor_id", ts_text(valid_from)).alias("vendor_sk"),
        "vendor_id",
        *ATTRIBUTES,
        valid_from.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        active.alias("is_active"),
        change_type.alias("change_type"),
        "source_row_hash",
    )


def _tombstone(df: DataFrame, at: Column) -> DataFrame:
    blank = df.select(
        "vendor_id",
        *[F.lit(None).cast(RATE if a == "commission_rate_decimal" else "string").alias(a) for a in ATTRIBUTES],
        md5_id("vendor_id", F.lit("DEACTIVATED")).alias("source_row_hash"),
        *[c for c in df.columns if c == "_at"],
    )
    return _version(blank, at, F.lit("DEACTIVATED"), F.lit(False))


def empty_dimension(spark) -> DataFrame:
    from courierlake.schemas import DIM_VENDOR

    return spark.createDataFrame([], DIM_VENDOR)


def sync_changes(dim: DataFrame, snapshot: DataFrame, sync_at) -> DataFrame:
    """Change rows one sync produces against the dimension as it stands:
    NEW (unknown vendor), REACTIVATED (current row inactive), CHANGED
    (different hash) and DEACTIVATED (active vendor missing from the
    sync). Unchanged vendors produce nothing. ``snapshot`` is the cleaned
    sheet rows of this sync."""
    at = F.lit(sync_at).cast("timestamp")
    snap = latest_per_vendor(snapshot)
    current = dim.filter(F.col("is_current")).select(
        "vendor_id", F.col("is_active").alias("_active"), F.col("source_row_hash").alias("_hash")
    )
    j = snap.join(current, "vendor_id", "left")
    change = (
        F.when(F.col("_hash").isNull(), "NEW")
        .when(~F.col("_active"), "REACTIVATED")
        .when(F.col("_hash") != F.col("source_row_hash"), "CHANGED")
    )
    upserts = _version(j.filter(change.isNotNull()), at, change, F.lit(True))
    gone = current.filter(F.col("_active")).join(snap.select("vendor_id"), "vendor_id", "left_anti")
    return upserts.unionByName(_tombstone(gone, at))


def apply_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """New dimension: every earlier version kept, the current row of each
    changed vendor closed at the change time, the change rows added."""
    closing = changes.select("vendor_id", F.col("valid_from").alias("_closed_at"))
    j = dim.join(closing, "vendor_id", "left")
    close = F.col("is_current") & F.col("_closed_at").isNotNull()
    kept = j.select(
        *[
            F.when(close, F.col("_closed_at")).otherwise(F.col("valid_to")).alias("valid_to")
            if c == "valid_to"
            else (~close & F.col("is_current")).alias("is_current")
            if c == "is_current"
            else F.col(c)
            for c in DIM_COLUMNS
        ]
    )
    return kept.unionByName(changes.select(*DIM_COLUMNS))


def with_validity(versions: DataFrame) -> DataFrame:
    """The dimension made of ``versions``, all change rows ever: each is valid
    until the vendor's next one starts."""
    closed = F.lead("valid_from").over(Window.partitionBy("vendor_id").orderBy("valid_from"))
    end = {"valid_to": closed, "is_current": closed.isNull()}
    return versions.select(*[end[c].alias(c) if c in end else F.col(c) for c in DIM_COLUMNS])


def state_of(versions: DataFrame) -> DataFrame:
    """What :func:`sync_changes` needs of the dimension made of ``versions``: the
    latest hash of each vendor and whether it is active."""
    latest = F.max_by(F.struct("is_active", "source_row_hash"), "valid_from").alias("_latest")
    return versions.groupBy("vendor_id").agg(latest).select("vendor_id", F.lit(True).alias("is_current"), "_latest.*")


def rebuild_dimension(cleaned: DataFrame) -> DataFrame:
    """Full rebuild of the type-2 dimension from every sync of the sheet,
    identical to applying the syncs one by one in time order.

    A sync is all rows sharing one ``ingested_at``. For each vendor's
    presence in sync i (in sync order): no earlier presence -> NEW; absent
    from sync i-1 but seen before -> REACTIVATED; hash differs from sync
    i-1 -> CHANGED. A presence not followed by one in sync i+1 leaves a
    DEACTIVATED tombstone at sync i+1. Versions then close at the next
    version's start. Everything is keyed by vendor; the sync index comes
    from the distinct sync times (one row per sync, broadcast after a size
    check)."""
    present = latest_per_vendor(cleaned)
    syncs = present.select(F.col("ingested_at").alias("_at")).distinct()
    syncs = syncs.withColumn("_i", F.row_number().over(Window.orderBy("_at")))
    nxt = syncs.select((F.col("_i") - 1).alias("_i"), F.col("_at").alias("_next_at"))
    if is_small(syncs):
        syncs, nxt = F.broadcast(syncs), F.broadcast(nxt)
    p = present.join(syncs, present["ingested_at"] == syncs["_at"]).join(nxt, "_i", "left")
    w = Window.partitionBy("vendor_id").orderBy("_i")
    p = p.select(
        "*",
        F.lag("_i").over(w).alias("_prev_i"),
        F.lag("source_row_hash").over(w).alias("_prev_hash"),
        F.lead("_i").over(w).alias("_next_i"),
    )
    change = (
        F.when(F.col("_prev_i").isNull(), "NEW")
        .when(F.col("_prev_i") < F.col("_i") - 1, "REACTIVATED")
        .when(F.col("_prev_hash") != F.col("source_row_hash"), "CHANGED")
    )
    upserts = _version(p.filter(change.isNotNull()), F.col("_at"), change, F.lit(True))
    gone = p.filter(
        F.col("_next_at").isNotNull()
        & (F.col("_next_i").isNull() | (F.col("_next_i") > F.col("_i") + 1))
    ).withColumn("_at", F.col("_next_at"))
    versions = upserts.unionByName(_tombstone(gone, F.col("_at")))
    return with_validity(versions)


def version_at(orders: DataFrame, dim: DataFrame, at_col: str = "created_at") -> DataFrame:
    """Attach to each order the vendor version valid at ``at_col``:
    ``valid_from <= t < valid_to`` with a NULL end open. Equi-join on the
    vendor, range as a join condition; orders without a version keep NULL
    version columns."""
    d = dim.select(
        "vendor_id",
        "valid_from",
        "valid_to",
        "vendor_name",
        "cuisine_type",
        "commission_rate_decimal",
        "neighborhood_canonical",
        "is_active",
    )
    at = F.col(at_col)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return left_join_spread(orders, d, "vendor_id", spread="order_id", condition=valid).drop("valid_to")


def current_versions(dim: DataFrame, carry_forward: bool = False) -> DataFrame:
    """The current row of each vendor. A deactivated vendor's current row
    is a tombstone with NULL attributes; with ``carry_forward`` the
    attributes of its last active version are used instead (is_active
    stays false), so its past orders keep their area and cuisine."""
    current = dim.filter(F.col("is_current"))
    if not carry_forward:
        return current
    last_active = (
        dim.filter(F.col("is_active"))
        .groupBy("vendor_id")
        .agg(F.max_by(F.struct(*ATTRIBUTES), "valid_from").alias("_a"))
    )
    j = current.join(last_active, "vendor_id", "left")
    keep = F.col("is_active")
    return j.select(
        *[
            (F.col(c) if c not in ATTRIBUTES else F.when(keep, F.col(c)).otherwise(F.col("_a")[c]).alias(c))
            for c in current.columns
        ]
    )
