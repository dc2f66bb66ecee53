"""Benchmark questions that leaked into documents, also with other numbers.

A text becomes a template: punctuation goes, letters are lower-cased, and
numbers, names and units turn into typed placeholders. Windows of five
words are hashed, both plain and as a template, and an equality join finds the
benchmark windows in the documents. Equal plain words always count. Where only
the templates are equal, the words behind the placeholders must be consistent:
where a benchmark item repeats a number or name, the document repeats its own.
So a question asked anew with other numbers counts as leaked, and a text that
merely follows the same pattern does not."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import BLANKS, documents
from courierlake.operators.broadcasting import broadcast_if_small

WINDOW = 5
MIN_SHARE = 0.8

# Units that stand after a number.
UNITS = (
    "mm cm m km in ft mi inch inches foot feet mile miles meter meters metre metres g kg mg lb lbs oz gram grams pound pounds "
    "ounce ounces ton tons l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours "
    "day days week weeks month months year years c f degree degrees percent dollar dollars euro euros cent cents kmh mph"
).split()

# Capitalised words that open sentences and questions but name nothing.
OPENERS = (
    "A An The This That These Those There Here It Its He She We You They His Her Our Your Their My What Whats Which Who Whose Whom "
    "When Where Why How If Then So But And Or Nor Not No Yes As At By For From In Into Of On Off Out Over To Up With Without Under "
    "After Before During Until Since While Because Although Though Is Are Was Were Be Do Does Did Has Have Had Can Could Will Would "
    "Shall Should May Might Must All Any Both Each Every Either Neither Some Many Much Most More Few One Two Three Suppose Assume "
    "Let Given Find Calculate Compute Determine Solve Show Prove Name Give Explain Describe Choose Question Answer Now Also Today"
).split()

# Placeholders: private characters, which no plain word has.
_NAME, _NUMBER, _UNIT = "\ue001", "\ue002", "\ue003"


def _plain(text: Column) -> Column:
    """``text`` without punctuation."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}\x20\x09-\x0D]+", "")


def _template(plain: Column) -> Column:
    """``plain`` in lower case with placeholders, word for word. Whether a word
    is a name depends on the word alone, so a text has the same template
    wherever it stands: names are capitalised and not among ``OPENERS``."""
    start, end = r"(?<![^\x20\x09-\x0D])", r"(?![^\x20\x09-\x0D])"
    out = F.regexp_replace(plain, rf"{start}(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(OPENERS)}){end})[^\x20\x09-\x0D]+", _NAME)
    out = F.regexp_replace(F.lower(out), rf"{start}[0-9][^\x20\x09-\x0D]*", _NUMBER)
    return F.regexp_replace(out, rf"(?<={_NUMBER}\x20)(?:{'|'.join(UNITS)}){end}", _UNIT)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def windows(texts: DataFrame, key: str, window: int, telling: bool = False) -> DataFrame:
    """(key, n_windows, at, hash, slots): one row per window of plain words,
    without slots, and one more per window with placeholders, whose ``slots``
    are hashes of the words behind them and NULL elsewhere.

    A template of placeholders alone would match every table of numbers, so it
    gets no row. With ``telling``, windows of nothing but numbers and names are left
    out and not counted, unless the text has no others."""
    hashes = lambda text: F.transform(_words(text), lambda w: F.xxhash64(w))
    plain = texts.select(F.col(key), _plain(F.col("text")).alias("plain"))
    both = plain.select(key, hashes(F.lower("plain")).alias("words"), hashes(_template(F.col("plain"))).alias("template"))
    n = F.size("words") - window + 1
    # Single elements, since slices would be copied for each window.
    part = lambda words, i: [F.get(words, i + k) for k in range(window)]

    def at(i: Column) -> Column:
        return F.struct(F.xxhash64(*part("words", i)).alias("plain"), F.xxhash64(*part("template", i)).alias("template"), i.alias("at"))

    def slots(i: Column) -> Column:
        return F.array(*[F.when(t != w, w) for t, w in zip(part("template", i), part("words", i))])

    def has_words(i: Column) -> Column:
        return reduce(or_, [t == w for t, w in zip(part("template", i), part("words", i))])

    every = F.when(n > 0, F.transform(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1), at))
    kept = both.select(key, "words", "template", n.alias("n_windows"), every.alias("every"))
    if telling:
        some = F.filter("every", lambda e: has_words(e["at"]))
        kept = kept.withColumn("every", F.when(F.size(some) > 0, some).otherwise(F.col("every"))).withColumn("n_windows", F.size("every"))
    none = F.lit(None).cast("array<bigint>")
    same = F.transform("every", lambda e: F.struct(e["at"].alias("at"), e["plain"].alias("hash"), none.alias("slots")))
    open_ = F.filter("every", lambda e: (e["plain"] != e["template"]) & has_words(e["at"]))
    alike = F.transform(open_, lambda e: F.struct(e["at"].alias("at"), e["template"].alias("hash"), slots(e["at"]).alias("slots")))
    # The outer form keeps Spark from checking the arrays' size in a filter,
    # which would compute them twice.
    return (
        kept.select(key, "n_windows", F.explode_outer(F.concat(same, alike)).alias("made"))
        .select(key, "n_windows", "made.*")
    )


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    share (of the item's windows), reworded (true if some of these windows are
    there only with other words behind the placeholders).

    Windows with the same plain words count, numbers among words included. Those that match through
    placeholders count where the whole occurrence is consistent. Items or
    documents that are NULL, empty or shorter than a window match nothing.
    Repeated documents and items count once. Either table may be empty."""
    asked = windows(benchmark.select("item_id", "text").distinct(), "item_id", window, telling=True).select(
        "item_id", "n_windows", F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots")
    )
    found = (
        windows(docs.select("doc_id", "text"), "doc_id", window)
        .select("doc_id", "at", "hash", "slots")
        .join(broadcast_if_small(asked), "hash")
    )
    plain = F.col("slots").isNull()
    pairs = F.when(~plain, F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["slots"].isNotNull()))
    # Windows of one occurrence lie at one distance from the item's.
    places = found.groupBy("doc_id", "item_id", "n_windows", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.when(plain, F.col("item_at"))).alias("same"),
        F.collect_set(F.when(~plain, F.col("item_at"))).alias("alike"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    meant = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"])))
    alike = F.when(meant == F.size("pairs"), F.col("alike")).otherwise(F.array().cast("array<int>"))
    marked = lambda items, same: F.transform(items, lambda i: F.struct(i.alias("item_at"), F.lit(same).alias("same")))
    n = F.count_distinct("at.item_at")
    return (
        places.select("doc_id", "item_id", "n_windows", F.explode(F.concat(marked(F.col("same"), True), marked(alike, False))).alias("at"))
        .groupBy("doc_id", "item_id", "n_windows")
        .agg(n.alias("n"), F.count_distinct(F.when(F.col("at.same"), F.col("at.item_at"))).alias("n_same"))
        .select("doc_id", "item_id", (F.col("n") / F.col("n_windows")).alias("share"), (F.col("n") > F.col("n_same")).alias("reworded"))
        .filter(F.col("share") >= min_share)
    )


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all ``documents``."""
    return leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
