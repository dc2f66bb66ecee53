"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stages before it kept. Stages are written as Parquet and read again, so a lost
executor never repeats an earlier stage. All but the last return documents.

    from corpus_pipeline import run
    run(spark, "/landing/2026-01-05")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courierlake.llm import leaks, lines, packing, quality, simhash
from courierlake.llm.common import documents, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules and the trusted-text ratio accept."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that another document keeps."""
    return lines.deduplicated(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, packing.vocabulary_file())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
