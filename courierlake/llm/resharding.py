"""Shards of equal row counts, made by moving as few bytes as possible.

The old shards' row counts and the new capacities form a small flow network.
A row that stays is free; one that leaves costs its bytes, and a shard gives
its smallest rows first. The solution says how many rows each shard gives and
which shards get them. Rows are numbered by size within their old shard in
parallel, and the number says whether a row leaves and where to."""

from __future__ import annotations

import heapq
import uuid
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierlake.llm.common import cut, documents, numbered
from courierlake.session import shared_dir

SHARDS = 24
ROW_BYTES = 8  # of a row besides its text


def row_size(text: Column) -> Column:
    return (F.octet_length(F.coalesce(text, F.lit(""))) + ROW_BYTES).cast("long")


@dataclass
class Block:
    """Rows ``first`` to ``last`` (exclusive) of old shard ``old``, by rising
    size, and their new shard and first slot there."""

    old: int
    first: int
    last: int
    shard: int
    slot: int


def transfers(rows: dict[int, int], next_bytes: dict[int, int], shards: int) -> list[Block]:
    """The cheapest flow of rows from old to new shards. ``rows`` by old shard;
    ``next_bytes``: the size of the row that a shard gives next, once it has given
    all that it must.

    All moves pass one hub between the old and the new shards, so a cheapest path
    starts at the old shard whose next row is smallest, and a heap finds it. Every
    shard may keep one row more than the least; where too many want to, those with
    the smallest next rows give it."""
    least, more = divmod(sum(rows.values()), shards)
    full = [old for old, n in rows.items() if old < shards and n > least]
    giving = set(heapq.nsmallest(max(0, len(full) - more), full, key=lambda old: (next_bytes[old], old)))
    larger = set(full) - giving
    others = (new for new in range(shards) if rows.get(new, 0) <= least)
    larger.update(islice(others, more - len(larger)))
    blocks, targets = [], []
    for old, n in rows.items():
        keeps = min(n, least + (old in larger)) if old < shards else 0
        if keeps:
            blocks.append(Block(old, n - keeps, n, old, 0))
    for new in range(shards):
        n, room = rows.get(new, 0), least + (new in larger)
        if n < room:
            targets.append([new, n, room])
    for old, n in rows.items():
        first, leaving = 0, n - (min(n, least + (old in larger)) if old < shards else 0)
        while first < leaving:
            new, slot, room = targets[-1]
            part = min(leaving - first, room - slot)
            blocks.append(Block(old, first, first + part, new, slot))
            first += part
            targets[-1][1] += part
            if slot + part == room:
                targets.pop()
    return blocks


def plan(sizes: DataFrame, shards: int) -> list[Block]:
    """``sizes`` (old, size) -> blocks. Two numbers for each old shard reach
    the driver."""
    by_size = cut(sizes.groupBy("old", "size").agg(F.count("*").alias("n")))
    rows = {r["old"]: r["n"] for r in by_size.groupBy("old").agg(F.sum("n").alias("n")).collect()}
    must = F.greatest(F.sum("n").over(Window.partitionBy("old")) - sum(rows.values()) // shards - 1, F.lit(0))
    upto = F.sum("n").over(Window.partitionBy("old").orderBy("size"))
    after = by_size.select("old", "size", must.alias("must"), upto.alias("upto")).filter("old < {0} and upto > must".format(shards))
    return transfers(rows, {r["old"]: r["size"] for r in after.groupBy("old").agg(F.min("size").alias("size")).collect()}, shards)


def reshard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with the integer column ``old`` (their shard now) -> the same
    rows without it, with ``shard`` (0 to ``shards`` - 1) and ``slot``, 0, 1, ...
    in each shard. Row counts differ by one at most. Own columns named shard or
    slot are replaced. Old shards beyond the new number are emptied, as are
    rows without one. NULL texts have no bytes; repeated rows are rows; an empty
    table gives an empty result."""
    rows = rows.drop("shard", "slot").withColumns({"old": F.coalesce("old", F.lit(shards)), "_size": row_size(F.col("text"))})
    blocks = plan(rows.select("old", F.col("_size").alias("size")), shards)
    spark = rows.sparkSession
    # At most two blocks for each old and new shard.
    where = spark.createDataFrame([(b.old, b.first, b.last, b.shard, b.slot) for b in blocks], "old int, _first long, _last long, shard int, _start long")
    placed = numbered(rows, "old", "_size", ["doc_id"], "_item").join(F.broadcast(where), "old")
    return (
        placed.filter("_item >= _first and _item < _last")
        .withColumn("slot", F.col("_start") + F.col("_item") - F.col("_first"))
        .drop("old", "_size", "_item", "_first", "_last", "_start")
    )


def rewrite(rows: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Writes the resharded rows to ``path``, one folder for each shard, and
    reads them back."""
    placed = reshard(rows, shards)
    placed.write.partitionBy("shard").parquet(path)
    # An empty table leaves no file to take the schema from.
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def files_as_shards(table: DataFrame) -> DataFrame:
    """Adds ``old``: the number of the file that a row lies in, by name."""
    named = table.withColumn("_file", F.col("_metadata.file_path"))
    # One short row for each file.
    files = sorted(r[0] for r in named.select("_file").distinct().collect())
    numbers = table.sparkSession.createDataFrame([(f, i) for i, f in enumerate(files)], "_file string, old int")
    return named.join(F.broadcast(numbers), "_file").drop("_file")


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrites all ``documents`` from their files into 24 shards and lists
    what lies where."""
    path = f"{shared_dir(spark)}/courierlake/shards/{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    return rewrite(files_as_shards(documents(spark, tables_dir)), path).select(
        "doc_id",
        row_size(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
