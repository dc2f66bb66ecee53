"""Main text of web pages, with the help of the other pages of their host.

The markup settles most blocks: text in the article is kept, text in menus,
adverts and the like goes. For blocks that it leaves open, on pages with an
article as on others, the host decides.
The token streams of a host's pages, without their articles, form a suffix
array as far as equal runs of eight tokens matter: every suffix has a key made
of its first eight tokens by doubling (one, two, four, eight), and sorting by
(host, key) puts equal runs next to each other. A longer repeat is a chain of
such runs, so its whole length is found. Runs found on at least three
different pages are boilerplate. Blocks that they mostly cover are removed,
and the blocks unique to a page stay.

Each task first sorts the suffixes of its own pages and passes on each run of
a host with at most three pages, so a host of any size, or a menu that is on
every page, is never gathered in one task."""

from __future__ import annotations

from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import written
from courierlake.llm.markup import MAIN, OTHER, blocks

RUN = 8  # tokens; a power of two
MIN_PAGES = 3
MIN_COVER = 0.5


def host_of(url: str | None) -> str:
    """Host name of a URL, without "www."; empty if there is none."""
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def suffix_keys(tokens: list[str]) -> np.ndarray:
    """A 64-bit key of the first ``RUN`` tokens of every suffix that long."""
    keys = np.array([xxhash.xxh64_intdigest(t) for t in tokens], np.uint64)
    size = 1
    while size < RUN:
        head = keys[: max(0, len(keys) - size)]
        keys = (head ^ (head >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + keys[size:]
        size *= 2
    return keys


def parsed(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, roles, texts): the blocks of every page row."""

    def run(batches):
        for batch in batches:
            found = [blocks(h.as_py()) for h in batch.column(2)]
            columns = [
                pa.array([host_of(u.as_py()) for u in batch.column(1)]),
                pa.array([[r for r, _ in b] for b in found], pa.list_(pa.string())),
                pa.array([[t for _, t in b] for b in found], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["page_id", "url", "host", "roles", "texts"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, host string, roles array<string>, texts array<string>"
    )


def _streams(rows: pd.DataFrame):
    """(row, suffix keys) of every page's stream outside its article."""
    for row in rows.itertuples():
        yield row, suffix_keys([w for r, t in zip(row.roles, row.texts) if r != MAIN for w in t.lower().split()])


def boilerplate(found: DataFrame) -> DataFrame:
    """(host, key) of the runs on at least ``MIN_PAGES`` different pages."""

    def run(batches):
        for rows in batches:
            parts = []
            for row, keys in _streams(rows):
                # Pages with equal text are one page.
                page = xxhash.xxh64_intdigest("\n".join(row.texts)) >> 1
                parts.append(pd.DataFrame({"host": row.host, "key": np.unique(keys).view(np.int64), "page": page}))
            if parts:
                suffixes = pd.concat(parts).drop_duplicates().sort_values(["host", "key"])
                yield suffixes.groupby(["host", "key"]).head(MIN_PAGES)

    runs = found.select("host", "roles", "texts").mapInPandas(run, "host string, key long, page long")
    return (
        runs.groupBy("host", "key", "page").count().groupBy("host", "key").count().filter(F.col("count") >= MIN_PAGES).select("host", "key")
    )


def _covered(found: DataFrame, repeated: DataFrame) -> DataFrame:
    """(uid, starts): where boilerplate runs start in the streams of ``found``."""

    def run(batches):
        for rows in batches:
            for row, keys in _streams(rows):
                yield pd.DataFrame({"uid": row.uid, "host": row.host, "key": keys.view(np.int64), "at": np.arange(len(keys))})

    suffixes = found.select("uid", "host", "roles", "texts").mapInPandas(run, "uid long, host string, key long, at int")
    return suffixes.join(repeated, ["host", "key"]).groupBy("uid").agg(F.collect_set("at").alias("starts"))


def unique_text(roles: pd.Series, texts: pd.Series, starts: pd.Series) -> pd.Series:
    """The article and the open blocks of a page that boilerplate runs do not
    mostly cover, in page order."""
    out = []
    for role, text, start in zip(roles, texts, starts):
        words = [len(t.split()) if r != MAIN else 0 for r, t in zip(role, text)]
        covered = np.zeros(sum(words) + RUN, bool)
        for at in start if start is not None else ():
            covered[at : at + RUN] = True
        ends = np.cumsum(words)
        kept = [
            t
            for r, t, n, end in zip(role, text, words, ends)
            if r == MAIN or r == OTHER and covered[end - n : end].sum() < MIN_COVER * n
        ]
        out.append(" ".join(kept))
    return pd.Series(out, dtype=object)


def main_text(pages: DataFrame) -> DataFrame:
    """One row per page row: page_id, url, text: the article and all open blocks
    except the host's boilerplate.

    A NULL or empty page has an empty text; pages without a host form one host.
    Nothing is cut for length; other columns are ignored; an empty table gives
    an empty result."""
    found = written(parsed(pages), "pages")
    found = found.withColumn("uid", F.xxhash64("page_id", "url", "texts"))
    is_open = F.array_contains("roles", OTHER)
    article = F.transform(F.filter(F.arrays_zip("roles", "texts"), lambda b: b["roles"] == MAIN), lambda b: b["texts"])
    settled = found.filter(~is_open).select("page_id", "url", F.array_join(article, " ").alias("text"))
    unsettled = found.filter(is_open)
    starts = _covered(unsettled, boilerplate(found))
    judged = unsettled.join(starts, "uid", "left").select("page_id", "url", F.pandas_udf(unique_text, "string")("roles", "texts", "starts").alias("text"))
    return settled.unionByName(judged)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for all ``pages``."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
