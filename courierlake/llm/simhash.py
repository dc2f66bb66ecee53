"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits`` of them. The search runs over distinct fingerprints, so a
group of exact copies counts once however large it is.

The index is hierarchical. The 64 bits are cut into ``max_bits + 2`` blocks;
fingerprints within ``max_bits`` agree on at least two blocks, so every pair
of blocks makes one masked bit pattern, and all fingerprints that share the
pattern form an upper node. Spark shuffles by node. Inside a node the
fingerprints are sorted by Gray rank, which keeps values that share leading
bits together: runs with the same leading 16, 32 and 48 bits are the lower
nodes. A query adds up differing bits on the way down and drops a whole run
as soon as the sum passes ``max_bits``.

A node reports a spanning forest of its links, not all pairs: a fingerprint
already reached is taken out of the search, so a cluster of n near copies
costs at most n - 1 links."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import cut, documents
from courierlake.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
LEVELS = (48, 32, 16, 0)  # right shifts that leave the leading 16, 32, 48 and 64 bits


def fingerprint(text: str | bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: A-Z lower-cased, words split at ASCII blanks,
    shingles of ``shingle`` words (repeats count; a shorter text is one
    shingle), XXH64 of each. A bit is set when it is set in over half of the
    hashes. No words: 0."""
    raw = text.encode() if isinstance(text, str) else text or b""
    words = raw.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(ends) - n :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) with ``bits`` the fingerprint as a signed long."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each value in Gray-code order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct fingerprints in Gray order with the runs that share their
    leading bits, searched top down."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits[np.argsort(gray_rank(bits))]
        self.first, self.child = [], []
        for shift in LEVELS:
            lead = self.bits >> np.uint64(shift)
            self.first.append(np.flatnonzero(np.concatenate(([True], lead[1:] != lead[:-1]))))
        for upper, lower in zip(self.first, self.first[1:]):
            self.child.append(np.append(np.searchsorted(lower, upper), len(lower)))
        self.alive = np.ones(len(self.bits), bool)

    def near(self, value: np.uint64, most: int) -> np.ndarray:
        """Places of all fingerprints within ``most`` bits of ``value``."""
        runs = np.arange(len(self.first[0]))
        for level, shift in enumerate(LEVELS):
            lead = (self.bits[self.first[level][runs]] ^ value) >> np.uint64(shift)
            runs = runs[np.bitwise_count(lead) <= most]
            if level < len(LEVELS) - 1:
                begin, end = self.child[level][runs], self.child[level][runs + 1]
                size = end - begin
                runs = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return runs  # each run of the last level is one fingerprint


def spanning_links(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join every two fingerprints connected within one node."""
    if len(bits) == 2:
        return [(int(bits[0]), int(bits[1]))] if np.bitwise_count(bits[0] ^ bits[1]) <= most else []
    index = GrayIndex(bits)
    links = []
    for start in range(len(bits)):
        if not index.alive[start]:
            continue
        index.alive[start] = False
        queue = [start]
        while queue:
            at = queue.pop()
            found = index.near(index.bits[at], most)
            found = found[index.alive[found]]
            index.alive[found] = False
            links += [(int(index.bits[at]), int(index.bits[x])) for x in found]
            queue += found.tolist()
    return links


def node_masks(most: int) -> list[int]:
    """Masks of every two of ``most + 2`` blocks of the 64 bits."""
    edges = [round(64 * i / (most + 2)) for i in range(most + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def similar_fingerprints(distinct: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """``distinct`` (bits long) -> links (a, b) between fingerprints at most
    ``most`` bits apart; connected fingerprints stay connected, but links that
    follow from others may be left out."""
    masks = [m - (1 << 64) if m >> 63 else m for m in node_masks(most)]
    nodes = distinct.select(
        "bits",
        F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "pattern"),
    )

    def report(bits: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        links = [x for a, b in zip(starts, ends) if b - a > 1 for x in spanning_links(bits[a:b], most)]
        if links:
            pairs = np.array(links, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches):
        # Rows come sorted by node; the last node of a batch may go on in the next.
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            cols = [np.concatenate((h, c.to_numpy(zero_copy_only=False).astype(np.int64))) for h, c in zip(held, batch.columns)]
            if not len(cols[0]):
                continue
            new = np.flatnonzero((cols[1][1:] != cols[1][:-1]) | (cols[2][1:] != cols[2][:-1])) + 1
            starts = np.concatenate(([0], new))
            yield from report(cols[0].view(np.uint64), starts[:-1], starts[1:])
            held = [c[starts[-1] :] for c in cols]
        yield from report(held[0].view(np.uint64), np.array([0]), np.array([len(held[0])]))

    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        nodes.repartition(parts, "mask", "pattern")
        .sortWithinPartitions("mask", "pattern")
        .select("bits", "mask", "pattern")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits),
    component_id (smallest doc_id reachable over links, itself included).

    NULL, empty and blank texts have fingerprint zero and link like any other;
    repeated rows give repeated rows; other columns of ``docs`` are ignored,
    and an empty table gives an empty result."""
    marks = cut(fingerprints(docs, shingle))
    heads = cut(marks.groupBy("bits").agg(F.min("doc_id").alias("head")))
    links = similar_fingerprints(heads.select("bits"), most)
    ends = heads.select(F.col("bits").alias("a"), F.col("head").alias("u"))
    linked = (
        links.join(ends, "a")
        .join(ends.toDF("b", "v"), "b")
        .select("u", "v")
    )
    groups = components(linked)
    named = heads.join(groups, heads["head"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "head").alias("component_id")
    )
    return marks.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(documents(spark, tables_dir))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies: of each group the document with the
    smallest doc_id stays. Groups that are alone never leave."""
    spare = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(*docs.columns)
