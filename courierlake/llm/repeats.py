"""Periodic runs: places where a text says the same few words over and over.

A run with period q is a longest stretch of words in which each word equals the
one q places before it. Such stretches are found with an enhanced suffix array.
Where two suffixes q words apart have exactly q words in common, a square (a
passage said twice) ends and its run with it. These pairs lie in the LCP
interval of depth q, in different children of it. So each suffix i of the
smaller child asks whether i + q or i - q lies in the other child: one look into
the inverse suffix array. The square is then rotated to the left, word by word,
up to the start of its run. No suffix tree is built.

Many texts are worked on at once, as numpy arrays in each task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_REPEATS = 4
MIN_WORDS = 6
BYTES_AT_ONCE = 2_000_000


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, its inverse and the LCP array (entry k: common words of the
    suffixes k - 1 and k), by prefix doubling.

    ``words`` ends with a separator. Separators are negative and all different,
    so no common beginning reaches across one."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks = [rank]  # by the first 1, 2, 4, ... words
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_):
        at = order[open_]
        key = rank[at].astype(np.int64) * n + rank[at + (1 << (len(ranks) - 1))]
        by_key = np.argsort(key, kind="stable")
        at, key = at[by_key], key[by_key]
        order[open_] = at
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        ranks.append(rank)
        open_ = open_[~(new & np.append(new[1:], True))]
    common = np.zeros(n, np.int32)
    k = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b = order[k - 1], order[k]
    for power in reversed(range(len(ranks))):
        same = (ranks[power][a] == ranks[power][b]) << power
        a, b = a + same, b + same
    common[k] = a - order[k - 1]
    return order, rank, common


class _Minima:
    """Answers how far values stay above a bound, for many places at once."""

    def __init__(self, values: np.ndarray, longest: int):
        self.levels = [values]  # minimum of 1, 2, 4, ... values from each place on
        while 1 << len(self.levels) <= longest:
            half = 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def left(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """First place from which all values before ``at`` are ``least`` or more."""
        for power in reversed(range(len(self.levels))):
            before = at - (1 << power)
            at = np.where((before >= 0) & (self.levels[power][np.maximum(before, 0)] >= least), before, at)
        return at

    def right(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """End of the values from ``at`` on that are ``least`` or more."""
        for power in reversed(range(len(self.levels))):
            level = self.levels[power]
            fits = at < len(level)
            at = at + ((fits & (level[np.where(fits, at, 0)] >= least)) << power)
        return at


def branching_squares(words: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of the last square of each run whose passage is said
    ``repeats`` times or more; periods that are multiples of a smaller one are
    found as well."""
    order, rank, common = suffix_array(words)
    k = np.flatnonzero(common)
    if not len(k):
        return k, k
    groups = np.diff(np.flatnonzero(np.append(common == 0, True)))
    minima = _Minima(common, int(groups.max()))
    depth = common[k]
    first = minima.left(k, depth) - 1  # the interval is first .. end - 1
    end = minima.right(k + 1, depth)
    wide = end - first >= repeats  # each repeat begins a suffix of the interval
    k, depth, first, end = k[wide], depth[wide], first[wide], end[wide]
    child = minima.left(k, depth + 1) - 1  # the child before k is child .. k - 1
    smaller_left = k - child <= end - k
    low, size = np.where(smaller_left, child, k), np.where(smaller_left, k - child, end - k)
    node = np.repeat(np.arange(len(k)), size)
    suffix = order[np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size) + low[node]]
    other_low, other_end = np.where(smaller_left, k, child)[node], np.where(smaller_left, end, k)[node]
    depth, first, end = depth[node], first[node], end[node]

    def inside(at, low, high):
        fits = (at >= 0) & (at < len(rank))
        place = rank[np.where(fits, at, 0)]
        return fits & (place >= low) & (place < high)

    starts, periods = [], []
    for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        found = inside(partner, other_low, other_end)
        for back in range(1, repeats - 1):
            found &= inside(start - back * depth, first, end)
        starts.append(start[found])
        periods.append(depth[found])
    return np.concatenate(starts), np.concatenate(periods)


def _rotate(words: np.ndarray, at: int, period: int) -> int:
    """Start of the run that a square at ``at`` belongs to."""
    step = 64
    while at:
        low = max(0, at - step)
        differ = np.flatnonzero(words[low:at] != words[low + period : at + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        at, step = low, 2 * step
    return at


def find_runs(words: np.ndarray, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period. ``words``: as
    for :func:`suffix_array`."""
    starts, periods = branching_squares(words, repeats)
    runs: list[tuple[int, int, int]] = []
    ends = starts + 2 * periods
    at_end: dict[int, list[tuple[int, int]]] = {}  # end -> (start, period)
    for i in np.lexsort((periods, ends)).tolist():
        end, period = int(ends[i]), int(periods[i])
        known = at_end.setdefault(end, [])
        if any(period % q == 0 and end - start >= 2 * period for start, q in known):
            continue  # the same run by a multiple of its period
        start = _rotate(words, int(starts[i]), period)
        known.append((start, period))
        if end - start >= max(min_words, repeats * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _frequent(words: np.ndarray, text: np.ndarray, repeats: int, min_words: int) -> np.ndarray:
    """Places where a run can lie: stretches of ``min_words`` or more words that
    are each said ``repeats`` times in the stretch. ``text`` numbers the texts."""
    places = np.arange(len(words))
    stretch = text.astype(np.int64)
    while len(places):
        _, kind, count = np.unique(stretch * (int(words.max()) + 1) + words[places], return_inverse=True, return_counts=True)
        stays = count[kind] >= repeats
        breaks = np.ones(int(stays.sum()), bool)
        kept, of = places[stays], stretch[stays]
        breaks[1:] = (np.diff(kept) != 1) | (np.diff(of) != 0)
        number = np.cumsum(breaks) - 1
        long = np.bincount(number, minlength=1)[number] >= min_words if len(number) else breaks
        if stays.all() and long.all():
            break
        places, stretch = kept[long], number[long]
    return places


def runs_of_texts(words: np.ndarray, bounds: np.ndarray, repeats: int, min_words: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text; text i has the words ``bounds[i] .. bounds[i + 1]``."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(bounds) - 1)]
    places = _frequent(words, text, repeats, min_words)
    if not len(places):
        return found
    # One separator after each stretch; words of different texts stay apart.
    last = np.append((np.diff(places) != 1) | (np.diff(text[places]) != 0), True)
    to = np.arange(len(places)) + np.cumsum(last) - last
    joined = np.empty(len(places) + int(last.sum()), np.int64)
    joined[to] = text[places] * (int(words.max()) + 1) + words[places]
    joined[to[last] + 1] = -1 - np.arange(int(last.sum()))
    origin = np.zeros(len(joined), np.int64)
    origin[to] = places
    for start, length, period in find_runs(joined, repeats, min_words):
        at = int(origin[start])
        found[text[at]].append((at - int(bounds[text[at]]), length, period))
    return found


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, and where those of each text begin."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, bounds = lists.flatten(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
    real = pc.greater(pc.binary_length(words), 0)  # outer blanks leave empty words
    return words.filter(real), np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[bounds]


def _collapsed(words: pa.Array, bounds: np.ndarray, runs: list[list[tuple[int, int, int]]]) -> pa.Array:
    """The texts with each run's passage said once."""
    kept = np.ones(len(words), bool)
    for at, own in zip(bounds, runs):
        for start, length, period in own:
            kept[at + start + period : at + start + length] = False
    ends = np.append(0, np.cumsum(kept))[bounds]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept))), " ")


def periodic_runs(docs: DataFrame, repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``runs`` (start, length and period in
    words, by start and period) and ``collapsed``, the words joined by single
    spaces without those that a run repeats.

    A run's passage is said ``repeats`` times or more (2 at least), in
    ``min_words`` words or more. Words end at ASCII blanks. A NULL or blank text
    has no runs and collapses to the empty text; repeated rows are treated each;
    other columns are ignored."""

    def run(batches):
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                words, bounds = _split(batch.column(1).slice(low, high - low))
                numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = runs_of_texts(numbers, bounds, repeats, min_words)
                found = pa.array([[dict(zip(fields, r)) for r in own] for own in runs], pa.list_(pa.struct([(f, pa.int64()) for f in fields])))
                collapsed = _collapsed(words, bounds, runs)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), found, collapsed], ["doc_id", "runs", "collapsed"])

    fields = ("start", "length", "period")
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one (ties: smallest start, then period) and
    digests of all runs and of the collapsed text, for every document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, start, period = (F.col("longest")[c] for c in ("length", "start", "period"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
