"""What each filter of a chain removes, in every order of the chain.

Filters overlap, so what one of them removes depends on those before it. The
removal game gives each coalition S of filters the number v(S) of documents
that at least one of them rejects. Its potential is built up from smaller
coalitions: P(S) = (v(S) + sum of P(S without i) for i in S) / |S|, with 0 for
the empty one. A filter's Shapley value, which is its removals averaged over
all orders, is P(all) - P(all without it), and every step of every order is a
difference v(S with i) - v(S). So the documents are read once and counted by
the set of filters that reject them; the orders only need those counts."""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import cut, documents, words_of

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"
FILTERS = ["A", "B", "C", "D", "E"]


def rejections(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document row: ``part`` (its source), whether each filter
    rejects it, and whether it is labelled ``good`` or ``toxic``.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are capitals A-Z. D: holds a symbol of ``#$%&*|``. E: a
    smaller doc_id has the same text.

    A NULL text is empty, a NULL source the empty string. Repeated rows of one
    doc_id are no copies of each other, and rows without a doc_id are no copies
    of anything. Labels are looked up by doc_id; missing ones count as neither."""
    text = F.coalesce("text", F.lit(""))
    words = words_of(F.col("text"))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    read = cut(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            (F.size(words) < MIN_WORDS).alias("A"),
            (100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words)).alias("B"),
            (100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)).alias("C"),
            text.rlike(SYMBOLS).alias("D"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    # The first document of each text is found again by its id, not by the
    # text: a text that very many documents share is no hot join key.
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copies = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    joined = read.join(first, ["doc_id", "digest"], "left").withColumn("E", copies).join(marks, "doc_id", "left")
    return joined.select("part", *FILTERS, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def _potentials(values: Column, n: int) -> Column:
    """n! times the potential of every coalition, from ``values`` = v. Coalitions
    are bit masks, so those without one filter come earlier in the array. The
    factor makes all potentials whole numbers, which the division keeps exact."""

    def extend(done: Column, coalition: Column) -> Column:
        total = math.factorial(n) * F.get(values, coalition)
        for bit in (1 << i for i in range(n)):
            inside = coalition.bitwiseAND(F.lit(bit)) != 0
            total += F.when(inside, F.get(done, coalition - bit)).otherwise(0)
        return F.array_append(done, (total / F.bit_count(coalition)).cast("long"))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << n) - 1)), F.array(F.lit(0).cast("long")), extend)


def order_steps(rejected: DataFrame, filters: list[str], part: str = "part") -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step`` (from 1) over all
    orders of ``filters``: boolean columns of ``rejected``, six at most, with
    names of one letter. ``good`` and ``toxic`` are boolean columns too.

    kept and removed count the documents of the part after and in this step;
    redundant those that the filter rejects but an earlier one removed;
    unique_fails those that only this filter rejects; good_lost and toxic_lost
    the removed ones with that mark; shapley the filter's removals summed over
    all orders. An empty table has no parts and gives no rows."""
    n = len(filters)
    everything = (1 << n) - 1
    failed = sum((F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(filters)), F.lit(0))
    sets = rejected.groupBy(part, failed.alias("failed")).agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    def removed_by_each_coalition(count: str) -> Column:
        return F.array(
            *[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(count)).otherwise(0)) for s in range(everything + 1)]
        )

    games = sets.groupBy(part).agg(
        F.sum("docs").alias("total"), *[removed_by_each_coalition(c).alias(c) for c in ("docs", "good", "toxic")]
    ).withColumn("potential", _potentials(F.col("docs"), n))
    steps = [
        {"filter_order": "".join(filters[i] for i in order), "step": k + 1, "own": 1 << i, "earlier": sum(1 << j for j in order[:k])}
        for order in permutations(range(n))
        for k, i in enumerate(order)
    ]
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")
    own, earlier = F.col("own"), F.col("earlier")

    def lost(game: str) -> Column:
        return F.get(game, own + earlier) - F.get(game, earlier)

    return games.select("*", F.inline(listed)).select(
        part,
        "filter_order",
        "step",
        (F.col("total") - F.get("docs", own + earlier)).alias("kept"),
        lost("docs").alias("removed"),
        (F.get("docs", own) - lost("docs")).alias("redundant"),
        (F.get("docs", F.lit(everything)) - F.get("docs", everything - own)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everything)) - F.get("potential", everything - own)).alias("shapley"),
    )


def document_filter_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of the five filters over all ``documents``, by source."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return order_steps(rejections(documents(spark, tables_dir), labels), FILTERS)
