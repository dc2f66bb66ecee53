"""The text operators against brute-force versions, on rows built here.
Texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import bisect
import collections
import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierlake.llm import binplan, leaks, lines, markup, packing, pages, personal, quality, resharding, revisits, simhash, tokencounts
from courierlake.llm.cuckoo import CuckooFilter

WORDS = "river stone the of and market quiet Lamp green seven turn over bridge night small paper".split()
ODD = [None, "", " \n\t ", "ü" * 30, "x" * 50_000, "one", "a b c", "tie tie tie tie tie tie"]


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    base = [text(rng, rng.randrange(5, 120)) for _ in range(40)]
    shared = "This line is found in several of the documents."
    near = [b[:-1] + "!" for b in base[:10]]
    texts = ODD + base + base[:6] + near + [f"{b}\n{shared}\n{shared.upper()} \nend {i}" for i, b in enumerate(base[20:28])]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns whose names the operators use themselves."""
    made = spark.createDataFrame([(i, t, "x", i, i, "y") for i, t in rows], "doc_id long, text string, lines string, bits long, first long, key string")
    return made.repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_fingerprint_uses_the_same_hash_as_spark(spark, docs, rows):
    got = {r.doc_id: r.bits for r in simhash.fingerprints(docs).collect()}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        parts = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [r[0] for r in spark.createDataFrame([(p,) for p in parts], "s string").select(F.xxhash64("s")).collect()] if i % 7 == 0 else None
        if hashes is not None:
            want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
            assert got[i] % (1 << 64) == want


def test_similar_fingerprints_keep_every_connection(spark):
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 30, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)) for _ in range(400)]
    bits = np.unique(np.concatenate([centre, centre[rng.integers(0, 30, 400)] ^ np.array(flips, np.uint64)]))
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    links = simhash.similar_fingerprints(table, 4).collect()

    def groups(pairs):
        head = {int(b): int(b) for b in bits}

        def find(x):
            while head[x] != x:
                x = head[x]
            return x

        for a, b in pairs:
            head[find(a)] = find(b)
        return {frozenset(x for x in head if find(x) == h) for h in {find(x) for x in head}}

    near = [(int(a), int(b)) for a in bits for b in bits if a < b and int(a ^ b).bit_count() <= 4]
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    assert all((a ^ b).bit_count() <= 4 for a, b in found)
    assert groups(found) == groups(near)


def test_near_duplicates_and_one_stays(docs, rows, none):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        same = min(j for j, u in rows if (u or "").split() == (t or "").split())
        assert got[i].component_id <= same
    assert got[0].fingerprint == "0" * 16 and got[2].component_id == 0
    kept = {r.doc_id for r in simhash.keep_one_per_group(docs).collect()}
    assert kept == {r.component_id for r in got.values()}
    assert simhash.near_duplicates(none).count() == 0


def expected_lines(rows):
    blank = " \t\n\r\x0b\x0c"
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(blank))
    held = collections.defaultdict(set)
    for i, t in rows:
        for x in (t or "").split("\n"):
            if len(key(x)) >= 20:
                held[key(x)].add(i)
    gone = lambda i, x: len(held.get(key(x), ())) >= 3 and i != max(held[key(x)])
    return {i: "\n".join(x for x in (t or "").split("\n") if not gone(i, x)) for i, t in rows}


def test_repeated_lines(docs, rows, none):
    want = expected_lines(rows)
    got = {r.doc_id: r for r in lines.without_repeated_lines(docs).collect()}
    assert {i: r.text or "" for i, r in got.items()} == want
    assert got[0].text is None and got[0].lines.total == 1
    assert sum(r.lines.dropped for r in got.values()) > 10
    again = lines.deduplicated(docs)
    assert again.columns == docs.columns and {r.lines for r in again.collect()} == {"x"}
    assert lines.without_repeated_lines(none).count() == 0


def test_line_store_forgets_deleted_documents(spark, docs, rows, scratch_dir):
    store = lines.LineStore(spark, f"{scratch_dir}/store", 4)
    store.insert(docs.filter("doc_id < 50"))
    before = {tuple(r) for r in store.counts.collect()}
    store.insert(docs.filter("doc_id >= 50"))
    assert {r.doc_id: r.text or "" for r in store.clean(docs).collect()} == expected_lines(rows)
    store.delete(docs.filter("doc_id >= 50"))
    assert {tuple(r) for r in store.counts.collect()} == before
    left = {r.shard: CuckooFilter.load(r.filter) for r in store.filters.collect()}
    assert all(left[s].contains(np.frombuffer(bytes(k)[:8], np.uint64)).all() for s, k, *_ in before)


def test_line_store_with_equal_tags(spark, scratch_dir, monkeypatch):
    """All keys leave the same tag, so the filter takes every new key for a known
    one. The store is opened anew for each change."""
    monkeypatch.setattr(lines, "_words", lambda keys: np.full(len(keys), 77, np.uint64))
    text = lambda name: "\n".join(f"{name} line number {n} of this document" for n in range(2))
    table = lambda ids, name: spark.createDataFrame([(i, text(name)) for i in ids], "doc_id long, text string")
    lines.LineStore(spark, scratch_dir, 1).insert(table([1], "first"))
    lines.LineStore(spark, scratch_dir).insert(table([2], "shared"))
    lines.LineStore(spark, scratch_dir).delete(table([1], ""))
    lines.LineStore(spark, scratch_dir).insert(table([3, 4], "shared"))
    store = lines.LineStore(spark, scratch_dir)
    assert sorted((r.n_docs, r.last_doc) for r in store.counts.collect()) == [(3, 4)] * 2
    left = {r.doc_id: r.lines.dropped for r in store.clean(table([2, 3, 4], "shared")).collect()}
    assert left == {2: 2, 3: 2, 4: 0}


def test_cuckoo_filter():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64)
    held = CuckooFilter.of(keys[:10_000])
    assert held.contains(keys[:10_000]).all() and held.contains(keys[10_000:]).mean() < 0.01
    held.remove(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all() and held.contains(keys[:5_000]).mean() < 0.01
    assert CuckooFilter.of(keys[:0]).contains(keys[:0]).size == 0


@pytest.mark.parametrize("lengths", [{}, {1: 3}, {4096: 5, 1: 1}, {n: 1 + n % 3 for n in range(1, 4097, 7)}, {3000: 50, 1000: 49, 96: 10}, {2049: 100, 7: 5000}])
def test_bin_plan_places_every_item_once(lengths):
    placed, bins = binplan.plan(lengths, 4096)
    seen, room = collections.Counter(), collections.defaultdict(list)
    for p in placed:
        for k in range(p.count):
            seen[p.length, p.first + k] += 1
            room[p.bin + k].append((p.offset, p.length))
    assert seen == {(n, k): 1 for n, c in lengths.items() for k in range(c)}
    for items in room.values():
        end = 0
        for offset, n in sorted(items):
            assert offset == end
            end += n
        assert end <= 4096
    least = max(-(-sum(n * c for n, c in lengths.items()) // 4096), sum(c for n, c in lengths.items() if n > 2048))
    assert len(room) == bins <= least * 1.02 + 1


def test_bin_plan_needs_no_more_bins_than_best_fit():
    """Lengths with a long tail, as documents have."""
    rng = random.Random(4)
    items = sorted((min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(4000)), reverse=True)
    room: list[int] = []
    for n in items:
        at = bisect.bisect_left(room, n)
        free = room.pop(at) if at < len(room) else 4096
        bisect.insort(room, free - n)
    assert binplan.plan(dict(collections.Counter(items)), 4096)[1] <= len(room)


def test_word_ids_equal_those_of_whole_texts():
    """Random characters, made up to hit case, symbols, blanks and accents."""
    with open(packing.vocabulary_file(), encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    rng = random.Random(11)
    latin = "aabcdeESTÉñßµºª½²07''.,-_#$  \n\t\r\x1c\x85\xa0\x01«÷×"
    wide = latin + "œŁΣİ́̌Jj“…—漢🙂"
    texts = ["".join(rng.choices(chars, k=rng.randrange(60))) for chars in (latin, wide) for _ in range(3000)]
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_round_trip(docs, rows, none):
    from tokenizers import Tokenizer

    vocabulary = packing.vocabulary_file()
    encode = Tokenizer.from_file(vocabulary).encode
    want = {i: encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    placed = packing.pack(docs, vocabulary, 256).collect()
    packed = {r.sequence_id: r.ids for r in packing.sequences(docs, vocabulary, 256).collect()}
    got = collections.defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        ids = packed[r.sequence_id][r.offset : r.offset + r.length]
        assert r.start == len(got[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        got[r.doc_id] += ids
    assert got == want and max(map(len, packed.values())) <= 256
    assert packing.pack(none, vocabulary).count() == 0


def test_token_counts_match_full_search(docs, rows, none):
    pieces = {"▁": -1.0, "▁ri": -2.0, "ver": -2.5, "r": -3.0, "i": -3.0, "▁the": -1.5, "e": -2.0, "ri": -2.2, "st": -4.0, "one": -3.0, "▁st": -4.5}
    trie = tokencounts.WordTrie(pieces)

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(best(word[n:]), pieces[word[:n]]) for n in range(1, len(word) + 1) if word[:n] in pieces]
        if word[0] not in pieces:
            size = len(word[0].encode())
            ways.append((tuple(x + (size - 1) * y for x, y in zip(best(word[1:]), (0, -1))), trie.unknown * size))
        return max((rest[0] + score, rest[1] - 1) for rest, score in ways) if ways else (-1e9, 0)

    for word in ["▁river", "▁rivers", "▁the", "▁then", "▁stone", "▁ü", "▁"]:
        assert trie.count([word]) == -best(word)[1], word
    model = os.path.join(os.environ["TOKENIZER_DIR"], tokencounts.VOCABULARY)
    got = {r.doc_id: r for r in tokencounts.token_counts(docs, model).collect()}
    assert len(got) == len(rows) and got[0].n_tokens == got[2].n_tokens == 0 and got[5].n_tokens == 1
    assert tokencounts.token_counts(none, model).count() == 0


def test_quality_rules(spark, docs, rows, none):
    rng = random.Random(2)
    good = [(1000 + i, text(rng, 90)) for i in range(200)]
    bad = [(2000 + i, " ".join(f"{rng.choice(WORDS).upper()}{rng.randrange(60)}$$$" for _ in range(90))) for i in range(30)]
    every = docs.select("doc_id", "text").union(spark.createDataFrame(good + bad, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in good[:160]] + [(None, 1, 0), (9999, 1, None), (2000, 0, 0)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge(every, labels).collect()}
    for i, t in rows + good:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {a + k for a, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(w), len(repeated), sum(map(len, w)))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    assert sum(got[i].kept for i, _ in good[160:]) >= 37 and not any(got[i].kept for i, _ in bad)
    assert quality.judge(none, labels).count() == 0
    assert all(r.kept != r.base_failed for r in quality.judge(docs, labels.limit(0)).collect())


def test_reworded_questions_are_found(spark, none):
    item = "A farmer named Anna has 12 km of fence and 30 cows, so how many cows stand on each of the 12 km of fence?"
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    new = item.replace("12", "45").replace("30", "7").replace("Anna", "Otto")
    texts = [item, "Before it. " + new + " And after it.", new.replace("45 km of fence?", "46 km of fence?"), item[:50], None, "", "a farmer and his cows " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in leaks.leaks(docs, items).collect()}
    assert got == {(0, 1): False, (1, 1): True}  # in text 2 the two numbers differ
    assert leaks.leaks(docs, items.limit(0)).count() == 0 and leaks.leaks(none, items).count() == 0
    assert {r.doc_id for r in leaks.without_leaks(docs, items).collect()} == {2, 3, 4, 5, 6}


def test_copied_question_with_one_changed_number_is_found(spark):
    """The question is made up."""
    item = (
        "A baker sells 12 boxes of bread every morning and packs each of the 12 boxes with fresh rolls from the oven. "
        "On market days the shop opens early and people from the whole valley wait in a long line before the door. "
        "If every box has room for eight rolls and none is left over, what does the baker count at noon?"
    )
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.replace("sells 12", "sells 13")), (2, item)], "doc_id long, text string")
    got = {r.doc_id: (r.share, r.reworded) for r in leaks.leaks(docs, items).collect()}
    n = len(item.split()) - 4
    assert got == {1: (pytest.approx((n - 4) / n), False), 2: (1.0, False)}


def test_tables_of_numbers_match_only_the_same_numbers(spark):
    item = "Add up these numbers and name the sum: " + " ".join(map(str, range(100, 160)))
    items = spark.createDataFrame([(1, item), (2, "7 8 9 10 11 12 13")], "item_id long, text string")
    reworded = item.replace("1", "3")
    texts = [" ".join(map(str, range(3000))), " ".join(map(str, range(5000, 9000))), reworded, item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = leaks.windows(docs, "doc_id", 5).filter("slots is not null and doc_id < 2")
    assert found.count() == 0
    got = {(r.doc_id, r.item_id): r.reworded for r in leaks.leaks(docs, items).collect()}
    assert got == {(0, 2): False, (2, 1): True, (3, 1): False}


def test_words_before_a_question_do_not_change_it(spark):
    """The questions are made up."""
    sums = "Tom has 3 apples. Tom buys 4 more apples at the market. How many apples are now in the basket?"
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, sums)], "item_id long, text string")
    again = sums.replace("Tom", "Ann").replace("3", "5")
    texts = ["Question: What is the capital of France?", "and Next, " + again, "What is the colour of snow?", again.replace("Ann buys", "Eve buys")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.reworded) for r in leaks.leaks(docs, items).collect()}
    assert got == {(0, 1): (1.0, False), (1, 2): (1.0, True)}  # text 3 has two names for one


def test_personal_data(spark, none):
    odd = ["a@b.c_x@d.e, a@b..c a@b.c.d. x@y@z.com", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4", "4111 1111-1111 1111 4111  1111 " + "7 " * 3000, "+1 (555) 010-2030 +12 34 +1234567890123456", "é😀 a@b.cc \x01 +49 30 1234567", None, ""]
    calls = [f"please call my phone (212) 555-01{i:02d} today" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(odd + calls)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal.personal_data(docs).collect()}

    def luhn(x):
        n = [int(c) for c in reversed(x)]
        return (sum(n[::2]) + sum(sum(divmod(2 * k, 10)) for k in n[1::2])) % 10 == 0

    digits = lambda x: re.sub("[^0-9]", "", x)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) < 256 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    ]
    for i, t in enumerate(odd + calls):
        want = [(k, m.start(), m.end()) for k, p, ok in rules for m in re.finditer(p, t or "") if ok(m[0])]
        assert [tuple(s) for s in got[i].base] == want, t
    assert personal.personal_data(none).count() == 0


@pytest.mark.parametrize("bare, announced", [(20, 200), (400, 20)])
def test_local_phones_are_added_in_any_mix(spark, bare, announced):
    """The numbers are made up."""
    texts = [f"see +1 (555) 010-{2000 + i} there" for i in range(bare)] + [f"call +1 555 010 {2000 + i} now" for i in range(announced)]
    local = len(texts)
    texts += [f"please call (212) 555-01{i:02d} today" for i in range(30)] + [f"order no 012-345-67{i:02d} is late" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal.personal_data(docs).collect()
    assert all(len(r.base) == (r.doc_id < local) for r in rows)
    assert {r.doc_id: [tuple(s) for s in r.added] for r in rows if r.added} == {local + i: [("phone", 12, 26)] for i in range(30)}


def test_labeler_reliability():
    rng = random.Random(1)
    votes, real = collections.Counter(), collections.Counter()
    for _ in range(5000):
        true = rng.random() < 0.4
        v = tuple(int(true if rng.random() < p else not true) for p in (0.9, 0.8, 0.7))
        votes[v] += 1
        real[v] += true
    belief = personal.reliabilities(votes)
    assert all(abs(belief[v] - real[v] / n) < 0.15 for v, n in votes.items())


def test_page_text(spark):
    head = "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
    story = "<article><h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<aside>side</aside><script>x='</p>'</script><section id=comments>Nice!</section><p hidden>no</p> five</article>"
    menu = "<div>Home News Sport Weather Travel Culture Video About this site</div>"
    plain = [f"{menu}<div>Story {k} has its own words {k * 7} and says {k * 13} things about {k * 17}</div>" for k in range(5)]
    html = [head + story + "<footer>Legal</footer>", None, "", head, "<p>&lt;b&gt; 1 < 2", *plain, plain[0]]
    table = spark.createDataFrame([(i, f"http://www.a.org/{i}", h, "z") for i, h in enumerate(html)], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in pages.main_text(table).collect()}
    assert got[0] == "A & B One two three four five"
    assert (got[1], got[2], got[3], got[4]) == ("", "", "", "<b> 1 < 2")
    assert all(got[5 + k] == f"Story {k} has its own words {k * 7} and says {k * 13} things about {k * 17}" for k in range(5))
    assert got[10] == got[5] and pages.main_text(table.limit(0)).count() == 0


def test_article_text_stays_whatever_its_parts_are_called():
    page = (
        '<article class="post overflow-hidden comments-open"><header class="entry-header"><h1>Title</h1></header><h2 id="search">Search</h2>'
        '<section id="form-and-function">Form</section><div class="share-buttons">Share</div><div class="wide comments">Nice</div>'
        '<p HIDDEN>no</p><p class=hidden>yes</p><p aria-hidden="true">no</p><p style="display: none">no</p></article>'
    )
    assert [t for role, t in markup.blocks(page) if role == markup.MAIN] == ["Title", "Search", "Form", "yes"]


def test_flow_and_resharding(spark, docs, rows, none, scratch_dir):
    size = {i: len((t or "").encode()) + 8 for i, t in rows}
    old = {i: (0, 0, 0, 1, 1, 7, 2)[i % 7] for i, _ in rows}
    named = docs.withColumn("old", F.element_at(F.array(*[F.lit(x) for x in (0, 0, 0, 1, 1, 7, 2)]), (F.col("doc_id") % 7 + 1).cast("int")))
    got = resharding.rewrite(named, f"{scratch_dir}/shards", 4).collect()
    assert {(r.doc_id, r.text, r.first) for r in got} == {(i, t, i) for i, t in rows}
    counts = collections.Counter(r.shard for r in got)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 4
    for s, n in counts.items():
        assert sorted(r.slot for r in got if r.shard == s) == list(range(n))
    moved = sum(size[r.doc_id] for r in got if r.shard != old[r.doc_id])
    least, more = divmod(len(rows), 4)
    leaving = [sorted(size[i] for i in old if old[i] == s) for s in range(4)]
    options = [sum(sum(x[: max(0, len(x) - least - (s in extra))]) for s, x in enumerate(leaving)) for extra in itertools.combinations(range(4), more)]
    assert moved == min(options) + sum(size[i] for i in old if old[i] == 7)
    empty = none.withColumn("old", F.lit(1))
    assert resharding.reshard(empty).count() == 0
    assert resharding.rewrite(empty, f"{scratch_dir}/empty").select("doc_id", "shard", "slot").collect() == []


def test_transfers_move_the_fewest_bytes():
    """Against every choice of the shards that end up one row larger."""
    rng = random.Random(3)
    for _ in range(300):
        shards = rng.randrange(1, 6)
        sizes = {old: sorted(rng.randrange(1, 9) for _ in range(rng.randrange(1, 9))) for old in rng.sample(range(8), rng.randrange(1, 7))}
        least, more = divmod(sum(map(len, sizes.values())), shards)
        ahead = {old: s[max(0, len(s) - least - 1)] for old, s in sizes.items() if old < shards}
        blocks = resharding.transfers({old: len(s) for old, s in sizes.items()}, ahead, shards)
        slots = collections.defaultdict(list)
        for b in blocks:
            slots[b.shard] += range(b.slot, b.slot + b.last - b.first)
        assert sorted(len(slots[s]) for s in range(shards)) == [least] * (shards - more) + [least + 1] * more
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
        taken = sorted((b.old, i) for b in blocks for i in range(b.first, b.last))
        assert taken == [(old, i) for old in sorted(sizes) for i in range(len(sizes[old]))]
        moved = sum(sum(sizes[b.old][b.first : b.last]) for b in blocks if b.shard != b.old)
        cost = lambda larger: sum(sum(s[: len(s) - least - (old in larger)] if len(s) > least + (old in larger) else []) if old < shards else sum(s) for old, s in sizes.items())
        assert moved == min(map(cost, itertools.combinations(range(shards), more)))
    many = {old: 50 + old % 7 for old in range(100_000)}
    assert len(resharding.transfers(many, dict.fromkeys(many, 10), 90_000)) < 300_000


def test_revisits(spark):
    day = "2024-03-0{} 10:00:00"
    rows = [
        (1, "HTTP://www.A.org:80?b=2&a=1#x", day.format(1), 200, {"ETag": '"v1"', "Content-Type": "text/html", "Expires": "1"}),
        (2, "http://a.org/?a=1&b=2", day.format(1), 304, {"etag": '"v1"'}),
        (3, "http://a.org/?a=1&b=2", day.format(3), 304, {"ETAG": 'W/"v1"', "expires": "2", "content-type": "none"}),
        (4, "http://a.org/?a=1&b=2", day.format(4), 200, {"ETag": '"v2"', "Last-Modified": "Sun, 03 Mar 2024 00:00:00 GMT"}),
        (5, "http://a.org/?a=1&b=2", day.format(5), 304, {"ETag": '"v1"'}),
        (6, "http://a.org/?a=1&b=2", day.format(6), 304, {"Last-Modified": "Sat, 02 Mar 2024 00:00:00 GMT"}),
        (7, "http://a.org/?a=1&b=2", day.format(7), 304, None),
        (8, None, day.format(8), 304, {}),
        (9, "http://a.org/?a=1&b=2", None, 304, {}),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, fetched_at string, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(table.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))).collect()}
    assert {i: (r.outcome, r.body_record_id) for i, r in got.items()} == {
        2: ("no earlier response", None),
        3: ("resolved", 1),
        5: ("validators differ", None),
        6: ("validators differ", None),
        7: ("resolved", 4),
        8: ("no earlier response", None),
        9: ("no earlier response", None),
    }
    assert got[3].headers == {"etag": 'W/"v1"', "expires": "2", "content-type": "text/html"}
    assert revisits.resolve_revisits(table.limit(0).withColumn("fetched_at", F.lit(None).cast("timestamp"))).count() == 0


def test_revisits_without_url_and_within_a_day(spark):
    at = "2024-03-01 10:{}"
    rows = [
        (1, None, at.format("00:00"), 200),
        (2, None, at.format("00:05"), 304),
        (3, "http://a.org/", None, 200),
        (4, "http://a.org/", at.format("00:10"), 304),
        (5, "http://a.org/", at.format("00:20"), 200),
        (6, "http://a.org/", at.format("00:30"), 304),
        (7, "http://a.org/", at.format("05:00"), 304),
        (8, "http://a.org/", at.format("59:00"), 200),
        (9, "http://a.org/", at.format("59:00"), 304),
        (10, "http://a.org/", "2024-03-02 00:00:00", 304),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, fetched_at string, status int").withColumn("headers", F.create_map().cast("map<string,string>"))
    got = revisits.resolve_revisits(table.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))).collect()
    assert {r.record_id: r.body_record_id for r in got} == {2: None, 4: None, 6: 5, 7: 5, 9: 5, 10: 8}


def test_quality_threshold_survives_wrong_labels(spark):
    """Six of a hundred trusted documents are junk in truth; made up for the test."""
    scores = [(i, 0.05 * (i % 10) / 10) for i in range(94)] + [(i, -1.0) for i in range(94, 100)]
    scored = spark.createDataFrame(scores, "doc_id long, score double")
    assert -0.1 < quality._threshold(scored, scored.select("doc_id")) < 0
    assert quality._threshold(scored.limit(0), scored.select("doc_id")) == float("-inf")


def test_parts_inside_an_article():
    named = ["article-comments", "user-comments", "ad-slot-top", "cookie-banner", "related-posts"]
    inside = "".join(f'<div class="{n}"><p>Not the story</p></div>' for n in named)
    page = f'<article><p>The story</p>{inside}<p class="page-section">goes on</p></article><article class="teaser"><p>Another one</p></article>'
    assert [text for role, text in markup.blocks(page) if role == markup.MAIN] == ["The story", "goes on"]


def test_repeats_of_the_host_decide_on_pages_with_an_article(spark):
    """Compared with a plain suffix array: sorted suffixes, neighbours' common heads."""
    rng = random.Random(5)
    say = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.randrange(500)}" for _ in range(n))
    bar, offer = say(20), say(11)
    table, open_blocks = [], {}
    for k in range(6):
        lead, aside = say(12), say(9)
        outside = [lead, bar] if k else [lead, bar + " " + say(30)]
        inside = [aside, offer]
        html = "".join(f"<div>{t}</div>" for t in outside) + f"<article><p>Story {k} {offer}</p>"
        html += "".join(f'<div class="acme-social">{t}</div>' for t in inside) + "<p>ends</p></article>"
        table.append((k, f"http://a.org/{k}", html))
        open_blocks[k] = (outside, inside)
    suffixes = sorted(
        (words[i:], k, i) for k, (o, n) in open_blocks.items() for words in [" ".join(o + n).lower().split()] for i in range(len(words))
    )
    covered = collections.defaultdict(set)
    for n, (head, k, i) in enumerate(suffixes):
        for length in range(len(head), 7, -1):
            near = [s for s in suffixes[max(0, n - 6) : n + 7] if s[0][:length] == head[:length]]
            if len({page for _, page, _ in near}) >= 3:
                covered[k].update(range(i, i + length))
                break
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()}
    for k, (outside, inside) in open_blocks.items():
        at, kept = 0, []
        for t in outside + inside:
            n = len(t.split())
            kept.append(t if len(covered[k] & set(range(at, at + n))) < n / 2 else "")
            at += n
        want = [*kept[:2], f"Story {k} {offer}", *kept[2:], "ends"]
        assert got[k] == " ".join(t for t in want if t)
        assert kept[0] and kept[2] and not kept[3] and bool(kept[1]) == (k == 0)


def test_every_trusted_document_counts(spark):
    """Each of them adds its words to the models of all folds but its own."""
    n = 20_100
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("good").alias("text"))
    docs = docs.union(spark.range(n, 2 * n).select("id", F.lit("other")))
    ratios = quality._fit(docs, docs.filter(f"doc_id < {n}").select("doc_id"))
    folds = [r["count"] for r in docs.filter(f"doc_id < {n}").groupBy(quality._fold().alias("f")).count().orderBy("f").collect()]
    assert sum(folds) == n and len(folds) == quality.FOLDS
    for fold, own in enumerate(folds):
        seen = n - own
        want = math.log((seen + quality.PRIOR / 2) / (seen + quality.PRIOR) * 2)
        assert abs(max(ratios[fold * quality.BUCKETS : (fold + 1) * quality.BUCKETS]) - want) < 1e-9


def test_no_trusted_document_is_left_out(spark):
    """30,000 documents made up for the test, all of them labelled."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    seen = []
    fit, threshold = quality._fit, quality._threshold
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "_fit", lambda d, t: seen.append(t.count()) or fit(d, t))
        patch.setattr(quality, "_threshold", lambda d, t: seen.append(t.count()) or threshold(d, t))
        labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
        quality.judge(docs, labels).count()
    assert seen == [30_000, 30_000]
