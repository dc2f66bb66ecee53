"""Byte-level BPE against another library's encoder, and read back. Texts are made up."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from courierlake.llm import bytebpe

ODD = [None, "", " ", "\n\n  x", "<|endoftext|>", "it's we'll DON'T", "naïve café", "你好 \U0001f600\U0001f600", "x" * 30_000, "12 345,6\t 7", "é‍\u0000", " 　a"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    marks = "abcdeE \n\t'.,-09éß中文😀ا"
    return list(enumerate(ODD + ["".join(rng.choices(marks, k=rng.randrange(200))) for _ in range(300)] + ODD[5:8]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_same_ids_and_exact_round_trip(spark, rows, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ranks = bytebpe.read_ranks(path)
    other = tiktoken.Encoding("own", pat_str=bytebpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe = bytebpe.ByteBPE(spark, path)
    docs = spark.createDataFrame([(i, t, "ids", "decoded") for i, t in rows], "doc_id long, text string, ids string, decoded string").repartition(3)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs)).collect()}
    assert len(got) == len(rows)
    token = {i: t for t, i in ranks.items()}
    for i, text in rows:
        text = text or ""
        assert got[i].ids == other.encode_ordinary(text)
        assert bytes(got[i].decoded) == text.encode()
        character = [k for k, c in enumerate(text) for _ in c.encode()]  # of each byte
        at = 0
        for n, start, end in zip(got[i].ids, got[i].starts, got[i].ends, strict=True):
            held = character[at : at + len(token[n])]
            assert (start, end) == (held[0], held[-1] + 1)
            at += len(token[n])


def test_ids_cut_inside_a_character(spark):
    bpe = bytebpe.ByteBPE(spark, bytebpe.ranks_file())
    ids = bpe.encode(spark.createDataFrame([(1, "\U0001f9ff")], "doc_id long, text string")).first().ids
    assert len(ids) > 1
    parts = bpe.decode(spark.createDataFrame([(0, ids[:1]), (1, ids[1:]), (2, None), (3, [])], "n int, ids array<int>")).orderBy("n").collect()
    assert (bytes(parts[0].decoded) + bytes(parts[1].decoded)).decode() == "\U0001f9ff"
    assert parts[2].decoded is None and bytes(parts[3].decoded) == b""
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0
