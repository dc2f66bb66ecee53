"""Lines repeated across documents, kept once, with documents that can be
taken back.

A :class:`LineStore` remembers which documents hold which line. Its state is
cut into shards by line key. Each shard has a cuckoo filter over its keys and
a part of the exact table (key, n_docs, last_doc). The filter says which keys
of a new batch may be known: the others are added without a look at the exact
table. Deleting documents lowers the counts, and keys without documents leave
filter and table, so inserting and then deleting documents gives the earlier
state back."""

from __future__ import annotations

import json
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import documents
from courierlake.llm.cuckoo import CuckooFilter
from courierlake.session import shared_dir
from courierlake.sources.sinks import folder_names, table_exists

MIN_CHARS = 20
MIN_DOCS = 3


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of a line without outer blanks and with A-Z lower-cased;
    None for keys under ``min_chars`` code points."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key) for every long enough line, once per document row."""

    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found = {line_key(x, min_chars) for x in (text.as_py() or b"").split(b"\n")} - {None}
                keys += found
                ids += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, key binary")


def _words(keys: pd.Series) -> np.ndarray:
    """The leading 64 bits of each key."""
    return np.frombuffer(b"".join(k[:8] for k in keys), np.uint64)


TABLES = {
    "refs": "shard int, key binary, doc_id long",
    "counts": "shard int, key binary, n_docs long, last_doc long",
    "filters": "shard int, filter binary",
}


class LineStore:
    """Lines and the documents that hold them, in a folder of its own.

    Every change ends with a state file that names the tables in use, so a new
    process goes on where the last change ended: ``LineStore(spark, root)`` opens
    a store that is there. ``shards`` is fixed for the life of a store; one task
    handles the distinct keys of one shard, so allow about a million keys a shard."""

    def __init__(self, spark: SparkSession, root: str, shards: int = 0):
        self.spark, self.root = spark, root
        states = sorted(n for n in folder_names(spark, f"{root}/state") if table_exists(spark, f"{root}/state/{n}"))
        if states:
            saved = json.loads(spark.read.text(f"{root}/state/{states[-1]}").first()[0])
            self.shards, self.changes, self.paths = saved["shards"], saved["changes"], saved["paths"]
        else:
            self.shards, self.changes, self.paths = shards, 0, {what: [] for what in TABLES}

    def _table(self, what: str) -> DataFrame:
        paths = self.paths[what]
        return self.spark.read.schema(TABLES[what]).parquet(*paths) if paths else self.spark.createDataFrame([], TABLES[what])

    @property
    def refs(self) -> DataFrame:
        """Each key with each document that holds it."""
        return self._table("refs")

    @property
    def counts(self) -> DataFrame:
        """The exact table: documents that hold a key, and the largest of them."""
        return self._table("counts")

    @property
    def filters(self) -> DataFrame:
        return self._table("filters")

    def _save(self, df: DataFrame, what: str) -> str:
        path = f"{self.root}/{what}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def _commit(self, **paths: list[str]) -> None:
        self.paths, self.changes = self.paths | paths, self.changes + 1
        state = json.dumps({"shards": self.shards, "changes": self.changes, "paths": self.paths})
        self.spark.createDataFrame([(state,)], "value string").coalesce(1).write.text(f"{self.root}/state/{self.changes:08d}")

    @staticmethod
    def _count(refs: DataFrame) -> DataFrame:
        return refs.groupBy("shard", "key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))

    def _maybe_known(self, keys: DataFrame) -> DataFrame:
        """``keys`` with ``known``: false where the filter rules them out."""

        def ask(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            known = CuckooFilter.load(held["filter"][0]).contains(_words(keys["key"])) if len(held) and len(keys) else False
            return keys.assign(known=known)

        grouped = keys.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return grouped.applyInPandas(ask, "shard int, key binary, n_docs long, last_doc long, known boolean")

    def _grown(self, new: DataFrame, counts: DataFrame) -> DataFrame:
        """The filters with the keys ``new``; those that get too full are built anew
        from the exact table ``counts``."""

        def grow(keys: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            words, shard = _words(keys["key"]), (keys if len(keys) else held)["shard"].iloc[0]
            grown = CuckooFilter.load(held["filter"][0]) if len(held) else CuckooFilter.of(words)
            fits = not len(held) or grown.add(words)
            return pd.DataFrame({"shard": [shard], "filter": [grown.dump() if fits else b""]})

        def build(keys: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"shard": keys["shard"][:1], "filter": [CuckooFilter.of(_words(keys["key"])).dump()]})

        grouped = new.select("shard", "key").groupBy("shard").cogroup(self.filters.groupBy("shard"))
        grown = self.spark.read.parquet(self._save(grouped.applyInPandas(grow, TABLES["filters"]), "grown"))
        full = grown.filter(F.length("filter") == 0).select("shard")
        if full.isEmpty():
            return grown
        rebuilt = counts.join(full, "shard").select("shard", "key").groupBy("shard").applyInPandas(build, TABLES["filters"])
        return grown.filter(F.length("filter") > 0).unionByName(rebuilt)

    def insert(self, docs: DataFrame, min_chars: int = MIN_CHARS) -> None:
        """Adds documents whose doc_ids the store does not hold yet. Rows with
        one doc_id count as one document."""
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        refs = self._save(line_keys(docs, min_chars).select(shard.alias("shard"), "key", "doc_id").distinct(), "refs")
        batch = self._count(self.spark.read.schema(TABLES["refs"]).parquet(refs))
        if not self.paths["counts"]:
            counts = self._save(batch, "counts")
            new = self.spark.read.parquet(counts)
        else:
            asked = self.spark.read.parquet(self._save(self._maybe_known(batch), "asked"))
            # Only keys that the filter may know are compared with the exact table.
            touched, unseen = (asked.filter(c).drop("known") for c in ("known", "not known"))
            merged = self.counts.unionByName(touched).groupBy("shard", "key")
            merged = merged.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
            counts = self._save(merged.unionByName(unseen), "counts")
            # A key can look known because another one left the same tag. It is new
            # all the same and needs a tag of its own, which stays when that one goes.
            new = unseen.unionByName(touched.join(self.counts, ["shard", "key"], "left_anti"))
        filters = self._save(self._grown(new, self.spark.read.parquet(counts)), "filters")
        self._commit(refs=[*self.paths["refs"], refs], counts=[counts], filters=[filters])

    def delete(self, doc_ids: DataFrame) -> None:
        """Takes documents (column doc_id) back; unknown ids change nothing."""
        ids = doc_ids.select("doc_id").distinct()
        touched = self.spark.read.parquet(self._save(self.refs.join(ids, "doc_id").select("shard", "key").distinct(), "touched"))
        refs = self._save(self.refs.join(ids, "doc_id", "left_anti").select("shard", "key", "doc_id"), "refs")
        left = self.spark.read.parquet(refs)
        recounted = self._count(left.join(touched, ["shard", "key"], "left_semi"))
        counts = self._save(self.counts.join(touched, ["shard", "key"], "left_anti").unionByName(recounted), "counts")
        gone = touched.join(self.spark.read.parquet(counts), ["shard", "key"], "left_anti")

        def leave(keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            held = CuckooFilter.load(old["filter"][0])
            held.remove(_words(keys["key"]))
            return pd.DataFrame({"shard": old["shard"], "filter": [held.dump()]})

        grouped = gone.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = self._save(grouped.applyInPandas(leave, TABLES["filters"]), "filters")
        self._commit(refs=[refs], counts=[counts], filters=[filters])

    def surplus(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """(doc_id, drop): the keys that each document loses, because at least
        ``min_docs`` documents hold them and a larger doc_id keeps them."""
        often = self.counts.filter(F.col("n_docs") >= min_docs).select("shard", "key", "last_doc")
        return (
            self.refs.join(often, ["shard", "key"])
            .filter("doc_id < last_doc")
            .groupBy("doc_id")
            .agg(F.collect_set("key").alias("drop"))
        )

    def clean(self, docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
        """``docs`` with the surplus lines taken out of ``text``, and a struct
        column ``lines`` (total, dropped)."""

        @F.arrow_udf("struct<text string, total long, dropped long>")
        def rebuild(texts: pa.Array, drops: pa.Array) -> pa.Array:
            out, total, dropped = [], [], []
            for text, drop in zip(texts.cast(pa.binary()), drops):
                raw, away = text.as_py(), drop.as_py()
                lines = (raw or b"").split(b"\n")
                total.append(len(lines))
                if away:
                    away = set(away)
                    kept = [x for x in lines if line_key(x, min_chars) not in away]
                    dropped.append(len(lines) - len(kept))
                    raw = b"\n".join(kept)
                else:
                    dropped.append(0)
                out.append(raw)
            arrays = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]
            return pa.StructArray.from_arrays(arrays, ["text", "total", "dropped"])

        drops = self.surplus(min_docs).toDF("_line_doc", "_line_drop")
        joined = docs.join(drops, docs["doc_id"] == F.col("_line_doc"), "left")
        built = joined.withColumn("_line_new", rebuild("text", "_line_drop"))
        others = [F.col("_line_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines"]
        return built.select(*others, F.struct("_line_new.total", "_line_new.dropped").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """All of ``docs`` with each repeated line left in the largest doc_id that
    holds it, and the column ``lines`` (total, dropped; an own column of that
    name is replaced).

    A NULL or empty text is one empty line and stays as it is; a text that
    loses all its lines becomes empty. Repeated rows of one doc_id count as
    one document. An empty table gives an empty result."""
    spark = docs.sparkSession
    store = LineStore(
        spark,
        f"{shared_dir(spark)}/courierlake/lines/{uuid.uuid4().hex}",
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # In two parts: the filter spares the second most of the exact table.
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    for part in range(2):
        store.insert(docs.filter(half == part), min_chars)
    return store.clean(docs, min_docs, min_chars)


def deduplicated(docs: DataFrame) -> DataFrame:
    """``docs``, same columns, with the lines that are kept. ``n_chars``, if
    there, is counted anew. Documents that only had surplus lines stay, empty."""
    own = {"lines": "_own_lines"}
    out = without_repeated_lines(docs.withColumnsRenamed(own)).drop("lines").withColumnsRenamed({v: k for k, v in own.items()})
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text for every document."""
    cleaned = without_repeated_lines(documents(spark, tables_dir))
    return cleaned.select(
        "doc_id",
        F.col("lines.total").alias("n_lines"),
        F.col("lines.dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
