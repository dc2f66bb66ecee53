"""Document quality: text rules and a likelihood ratio against trusted text.

Words and neighbouring word pairs are hashed into a fixed number of buckets.
Two multinomials over the buckets, one of trusted documents and one of the
whole corpus, give each bucket a log-likelihood ratio; a document's score is
the mean over its n-grams, so length does not matter. Every document is held
against one threshold: no sampling, the same answer in every run.

All trusted documents count, in the model and in the threshold. Documents are
dealt into a few folds by their id, and each is scored by a model of the trusted
documents of the other folds, so none is judged by a model that has seen it."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import cut, documents, words_of
from courierlake.operators.broadcasting import broadcast_if_small

BUCKETS = 1 << 14
FOLDS = 4
# Trusted ids up to this number go to every task (some 16 MB); more are joined
# by a shuffle.
MAX_BROADCAST = 1_000_000
# Ranks of the threshold's quantiles are exact up to one part in this many.
RANKS = 100_000
# Weight of the corpus distribution in the trusted one, in n-grams.
PRIOR = 100_000
# The threshold lies below the scores of trusted documents, by this
# part of the distance from their median to their lowest, where "lowest" leaves
# out one in ten: labels can be wrong.
MARGIN = 1.0
WRONG_LABELS = 0.1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _ngrams(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    both = F.zip_with(F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(2), pairs), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(hashes, both), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _with_hashes(docs: DataFrame) -> DataFrame:
    return docs.withColumn("words", words_of(F.col("text"))).withColumn(
        "hashes", F.transform("words", lambda w: F.xxhash64(w))
    )


def _repeated_words(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside 3-word windows that occur at
    least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours. Their places,
    sorted again, each add the words up to the next place, three at most. No
    window is compared with all others, and most texts repeat none."""
    n = F.size("hashes")
    starts = F.when(n >= 3, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    h = F.col("hashes")
    df = df.withColumn("starts", starts).withColumn(
        "windows", F.transform("starts", lambda i: F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2)))
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("placed", F.when(repeats, F.array_sort(F.arrays_zip("windows", "starts"))))
    placed = F.col("placed")
    equal = F.filter(
        placed,
        lambda x, i: F.coalesce(F.get(placed, i - 1)["windows"] == x["windows"], F.lit(False))
        | F.coalesce(F.get(placed, i + 1)["windows"] == x["windows"], F.lit(False)),
    )
    df = df.withColumn("places", F.sort_array(F.transform(equal, lambda x: x["starts"])))
    steps = F.zip_with(
        "places", F.slice("places", F.lit(2), F.size("places")), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))
    )
    total = F.aggregate(steps, F.lit(0).cast("long"), lambda s, x: s + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def _fold() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")


def _fit(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each bucket, for each fold in turn: of the trusted
    documents (doc_id) outside the fold against the corpus. All words of their
    texts count. The trusted distribution is smoothed towards the corpus, so
    n-grams that no trusted document shows say little unless the corpus has many
    of them."""
    marks = broadcast_if_small(trusted.select("doc_id", _fold().alias("fold")), MAX_BROADCAST)
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    counts = (
        _with_hashes(marked)
        .select("fold", F.explode_outer(_ngrams(F.col("hashes"))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("all"), *[F.count_if(F.col("fold") == f).alias(f"good{f}") for f in range(FOLDS)])
        .filter("bucket is not null")  # texts without words
        .collect()  # BUCKETS rows at most
    )
    everything = sum(r["all"] for r in counts)
    ratios = [0.0] * (FOLDS * BUCKETS)
    for fold in range(FOLDS):
        good = {r["bucket"]: sum(r[f"good{f}"] for f in range(FOLDS) if f != fold) for r in counts}
        total = sum(good.values())
        for r in counts:
            share = r["all"] / everything
            ratios[fold * BUCKETS + r["bucket"]] = math.log((good[r["bucket"]] + PRIOR * share) / (total + PRIOR) / share)
    return ratios


def _threshold(scored: DataFrame, trusted: DataFrame) -> float:
    """A score that good documents reach, from those of all ``trusted`` ones."""
    quantiles = F.percentile_approx("score", [WRONG_LABELS, 0.5], RANKS)
    found = scored.join(trusted, "doc_id").agg(quantiles.alias("q")).first()["q"]
    if not found:
        return -math.inf
    low, middle = found
    return low - MARGIN * (middle - low)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, score, base_failed and kept.

    ``labels`` (doc_id, quality, toxic) names trusted documents: quality 1 and
    not toxic. Without any, only the text rules decide. A NULL text has no
    words and fails; labels that are NULL or of unknown documents are ignored;
    repeated rows are judged each; an empty table gives an empty result."""
    trusted = cut(
        labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    )
    ratios = _fit(docs, trusted)
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = _repeated_words(_with_hashes(docs.select("doc_id", "text")))
    df = df.withColumn("lines", lines).withColumn("ngrams", _ngrams(F.col("hashes")))
    df = df.withColumn("first", _fold() * BUCKETS)
    total = F.aggregate("ngrams", F.lit(0.0), lambda s, b: s + F.get(table, F.col("first") + b))
    scored = cut(
        df.select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            (total / F.greatest(F.size("ngrams"), F.lit(1))).alias("score"),
        )
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    least = _threshold(scored.filter(~failed), trusted)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= F.lit(least)))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules and verdict for all ``documents``."""
    return judge(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rejected documents."""
    rejected = judge(docs, labels).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
