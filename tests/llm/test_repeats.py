"""Periodic runs against a search of every period. Texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from courierlake.llm.repeats import periodic_runs, run_summary


def all_runs(words: list[str], repeats: int, min_words: int) -> list[tuple[int, int, int]]:
    """Longest stretches for each period, smallest periods first."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = q
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - begin + q >= max(min_words, repeats * q) and i > begin:
                found.setdefault((begin - q, i), q)
            i += 1
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(6)
    made = [None, "", " \n ", "one", "na " * 5, "na " * 6, "Ü ü " * 9, "x y " * 7, "word " * 30_000, "\va b\fa b a b a b\r\n"]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(1, 70))]
        begin, period = rng.randrange(len(words)), rng.randrange(1, 12)
        looped = [w if i < begin else words[min(begin + (i - begin) % period, len(words) - 1)] for i, w in enumerate(words)]
        made.append(rng.choice([" ", "  ", "\n"]).join(looped + rng.choices("abc", k=rng.randrange(9))))
    return made + made[-5:]


@pytest.mark.parametrize("repeats,min_words", [(4, 6), (2, 2), (3, 8)])
def test_runs_and_collapsed_text(spark, texts, repeats, min_words):
    rows = [(i, t, "runs", 1) for i, t in enumerate(texts) if repeats > 3 or len(t or "") < 1000]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, start int").repartition(3)
    got = {r.doc_id: r for r in periodic_runs(docs, repeats, min_words).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = all_runs(words, repeats, min_words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i].runs] == want
        dropped = {j for start, length, period in want for j in range(start + period, start + length)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)


def test_longest_run_is_named(spark):
    text = "a a a a a a x b c b c b c b c y d e d e d e d e"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = run_summary(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (3, 7, 8, 2, 4000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert run_summary(docs.limit(0)).count() == 0
