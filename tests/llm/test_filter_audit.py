"""Filter orders against a filter chain run order by order. Texts are made up."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from courierlake.llm.filteraudit import FILTERS, order_steps, rejections

SCHEMA = "doc_id long, text string, source string, good string, digest string"


def made_documents() -> list[tuple]:
    rng = random.Random(4)
    texts = [None, "", " \n", "é" * 50, "A" * 60_000, "a $", "word " * 300]
    for _ in range(60):
        words = [f"{'W' if rng.random() < 0.1 else 'w'}{rng.randrange(rng.choice([60, 900]))}" for _ in range(rng.choice([150, 199, 200, 400]))]
        texts.append(" ".join(words) + rng.choice(["", "", " #"]))
    texts += texts[5:25]
    return [(i, t, rng.choice(["news", "web", None, ""]), "x", "y") for i, t in enumerate(texts)]


def failing(rows: list[tuple]) -> dict[int, str]:
    out = {}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and (u or "") == text for j, u, *_ in rows),
        }
        out[i] = "".join(f for f, bad in tests.items() if bad)
    return out


def test_every_order_as_if_run_one_by_one(spark):
    rows = made_documents()
    labels = {i: (i % 3 == 0, i % 5 == 0) for i, *_ in rows if i % 2}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    marks = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(9999, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in order_steps(rejections(docs, marks), FILTERS).collect()}

    bad = failing(rows)
    parts = {}
    for i, _, source, *_ in rows:
        parts.setdefault(source or "", []).append(i)
    want, totals = {}, {}
    for part, ids in parts.items():
        for order in itertools.permutations(FILTERS):
            left = list(ids)
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in bad[i]]
                left = [i for i in left if f not in bad[i]]
                totals[part, f] = totals.get((part, f), 0) + len(removed)
                want[part, "".join(order), step] = (
                    len(left),
                    len(removed),
                    sum(f in bad[i] for i in ids) - len(removed),
                    sum(bad[i] == f for i in ids),
                    sum(labels.get(i, (0, 0))[0] for i in removed),
                    sum(labels.get(i, (0, 0))[1] for i in removed),
                )
    assert got == {(p, o, s): (*v, totals[p, o[s - 1]]) for (p, o, s), v in want.items()}


def test_copies_need_another_doc_id(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (None, "a", "s"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(r.E for r in rejections(docs, labels).collect()) == [False] * 4 + [True]
    assert order_steps(rejections(docs.limit(0), labels), FILTERS).count() == 0


@pytest.mark.parametrize("filters", [["x"], ["x", "y"]])
def test_fewer_filters(spark, filters):
    rejected = spark.createDataFrame([("p", True, True, True, False)] * 3 + [("p", False, True, False, False)], "part string, x boolean, y boolean, good boolean, toxic boolean")
    got = {(r.filter_order, r.step): (r.removed, r.shapley) for r in order_steps(rejected, filters).collect()}
    assert got == ({("x", 1): (3, 3)} if len(filters) == 1 else {("xy", 1): (3, 3), ("xy", 2): (1, 5), ("yx", 1): (4, 5), ("yx", 2): (0, 3)})
