"""Personal data in texts: exact patterns, and spans found by weak labels.

Strict patterns give the base spans (e-mail and IP addresses, payment cards,
international phone numbers). Wider patterns propose more: phone numbers
without a country code and addresses spelled with "at" and "dot". Three
labelers vote on every candidate: its form, a gazetteer of known parts, and
the words before it. Expectation-maximisation over the vote patterns, with the
strict spans as known real ones, estimates how reliable each labeler is and how
likely each candidate is real; with these as labels a naive Bayes classifier
over the span's shape and context is trained, and it decides which proposals
are added. Base spans always stay."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlake.llm.common import cut, documents

KINDS = ("email", "ip", "card", "phone")
_EDGE = "\u0001"  # put around matches; replaced by a neighbour in the text first

# Loops over single characters only, so that no text is too long for the
# matcher. A match starts where the run of its characters does.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-][A-Za-z0-9.-]*?"
    r"(?=\z|[^A-Za-z0-9.-]|\.(?![A-Za-z0-9-]))"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Both ends of digits that are joined by at most one blank or hyphen.
DIGITS_EDGE = r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9])|(?<=[0-9])(?![\x20-]?[0-9])"
HAS_CARD = r"[0-9](?:[\x20-]?[0-9]){12}"
WIDE_PHONE = r"(?<![0-9+(.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"
WIDE_EMAIL = r"(?i)\b[a-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[a-z0-9-]{1,64}\x20?(?:[(\[]dot[)\]]|\.)\x20?[a-z]{2,10}\b"

# Words that announce each kind, and parts that are often in real ones.
CONTEXT = {"email": r"mail|contact|write|reach", "phone": r"call|phone|tel|mobile|fax|contact"}
COUNTRY = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
GAZETTEER = {
    "email": r"(?i)(?:gmail|yahoo|hotmail|outlook|icloud|proton|example|mail)",
    "phone": rf"^(?:\+{COUNTRY}[\x20.-]*)?\(?[2-9][0-9]",  # area codes
}
ROUNDS = 50


def _spans(parts: Column, valid) -> Column:
    """Array of (start, end, value), in code points, of the ``valid`` matches.
    ``parts``: the text cut at both ends of every match."""
    inner = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: (i % 2 == 1) & valid(F.get(parts, i)))

    def span(i: Column) -> Column:
        start = F.length(F.array_join(F.slice(parts, F.lit(1), i), ""))
        value = F.get(parts, i)
        return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))

    return F.transform(inner, span)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def with_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text, email, ip, card, phone, wide_email, wide_phone): arrays of
    spans by kind. A NULL text is empty."""
    text = F.col("text")
    df = docs.select("doc_id", F.translate(F.coalesce("text", F.lit("")), _EDGE, "\u0002").alias("text"))
    around = lambda pattern: F.regexp_replace(text, f"({pattern})", f"{_EDGE}$1{_EDGE}")
    n = lambda v: F.length(_digits(v))
    digit = text.rlike("[0-9]")
    marked = {
        "email": (F.contains(text, F.lit("@")), around(EMAIL)),
        "ip": (digit, around(IP)),
        "card": (text.rlike(HAS_CARD), F.regexp_replace(text, DIGITS_EDGE, _EDGE)),
        "phone": (F.contains(text, F.lit("+")), around(PHONE)),
        "wide_email": (text.rlike(r"(?i)[(\[]at[)\]]"), around(WIDE_EMAIL)),
        "wide_phone": (digit, around(WIDE_PHONE)),
    }
    valid = {
        "ip": lambda v: v.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": lambda v: n(v).between(13, 19) & F.call_function("luhn_check", F.when(n(v).between(13, 19), _digits(v)).otherwise("1")),
        "phone": lambda v: n(v).between(9, 15),
    }
    # Texts that cannot hold a kind are not searched for it.
    df = df.withColumns({k: F.when(may, F.split(text_cut, _EDGE)) for k, (may, text_cut) in marked.items()})
    df = df.withColumns({k: _spans(F.col(k), valid.get(k, lambda v: F.lit(True))) for k in marked})
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return df.withColumns({c: F.coalesce(c, none) for c in df.columns[2:]})


def _candidates(found: DataFrame) -> DataFrame:
    """Every e-mail and phone span with its votes and features."""
    base = F.concat(*KINDS)

    def described(kind: str, form: int):
        """Votes and features of one span; ``form`` 1: a strict pattern's."""

        def describe(s: Column) -> Column:
            before = F.substring("text", F.greatest(s["start"] - 24, F.lit(0)) + 1, F.least(s["start"], F.lit(25)))
            return F.struct(
                F.lit(kind).alias("kind"),
                s["start"].alias("start"),
                s["end"].alias("end"),
                F.lit(form).alias("form"),
                s["value"].rlike(GAZETTEER[kind]).cast("int").alias("gazetteer"),
                before.rlike(f"(?i)(?:{CONTEXT[kind]})").cast("int").alias("context"),
                F.least(F.length(_digits(s["value"])), F.lit(15)).alias("digits"),
                F.least(F.length(s["value"]) / 8, F.lit(8)).cast("int").alias("size"),
            )

        return describe

    def apart(w: Column) -> Column:
        return ~F.exists(base, lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"]))

    rows = []
    for kind in ("email", "phone"):
        rows += [F.transform(kind, described(kind, 1)), F.transform(F.filter(f"wide_{kind}", apart), described(kind, 0))]
    return found.select("doc_id", F.explode_outer(F.concat(*rows)).alias("c")).filter("c is not null").select("doc_id", "c.*")


def reliabilities(votes: dict[tuple[int | None, ...], int]) -> dict[tuple[int | None, ...], float]:
    """Expectation-maximisation over how often each vote pattern occurs ->
    probability that a candidate with these votes is real. None: no vote.
    Patterns whose first vote is None are known to be real. They show how
    reliable the other labelers are, but not how many of the rest are real."""
    belief = {v: 1.0 if v[0] is None else (sum(x or 0 for x in v) + 0.5) / (len(v) + 1) for v in votes}
    for _ in range(ROUNDS):
        asked = [(v, n) for v, n in votes.items() if v[0] is not None]
        prior = math.log((sum(n * belief[v] for v, n in asked) + 1) / (sum(n * (1 - belief[v]) for v, n in asked) + 1))
        odds = {}
        for v, _n in asked:
            odds[v] = prior
            for i, vote in enumerate(v):
                if vote is None:
                    continue
                voted = [(w, n) for w, n in votes.items() if w[i] is not None]
                same = [(w, n) for w, n in voted if w[i] == vote]
                odds[v] += math.log((sum(n * belief[w] for w, n in same) + 0.5) / (sum(n * belief[w] for w, n in voted) + 2))
                odds[v] -= math.log((sum(n * (1 - belief[w]) for w, n in same) + 0.5) / (sum(n * (1 - belief[w]) for w, n in voted) + 2))
        belief |= {v: 1 / (1 + math.exp(-max(-50, min(50, x)))) for v, x in odds.items()}
    return belief


def span_weights(rows: list[tuple[tuple[int | None, ...], tuple, int]]) -> tuple[float, dict[tuple[int, int], float]]:
    """Naive Bayes trained on (votes, features, count) with the estimated
    probabilities as labels -> prior log-odds and log-odds by (feature, value).
    It learns from proposals only: strict spans would teach it their form."""
    votes: dict[tuple[int | None, ...], int] = defaultdict(int)
    for v, _, n in rows:
        votes[v] += n
    belief = reliabilities(votes)
    real = defaultdict(float)
    false = defaultdict(float)
    for v, features, n in rows:
        if v[0] is None:
            continue
        for key in [None, *enumerate(features)]:
            real[key] += n * belief[v]
            false[key] += n * (1 - belief[v])
    prior = math.log((real[None] + 1) / (false[None] + 1))
    return prior, {
        k: math.log((real[k] + 1) / (real[None] + 2)) - math.log((false[k] + 1) / (false[None] + 2)) for k in real if k is not None
    }


FEATURES = ("gazetteer", "context", "digits", "size")


def _added(candidates: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end) of the proposals that the classifier accepts."""
    columns = ("form", "gazetteer", "context", "digits", "size")
    table = candidates.groupBy("kind", *columns).count().collect()  # at most 2 * 2**3 * 16 * 9 rows
    accepted = F.lit(False)
    for kind in ("email", "phone"):
        # Strict spans are real, and often stand without a word that announces them.
        rows = [((None, r.gazetteer, None) if r.form else (0, r.gazetteer, r.context), tuple(r[f] for f in FEATURES), r["count"]) for r in table if r.kind == kind]
        if not rows:
            continue
        prior, weights = span_weights(rows)
        odds = F.lit(prior)
        for i, name in enumerate(FEATURES):
            pairs = [F.lit(x) for (j, value), w in weights.items() if j == i for x in (int(value), float(w))]
            odds = odds + F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(name)), F.lit(0.0))
        accepted = accepted | ((F.col("kind") == kind) & (odds > 0))
    return candidates.filter((F.col("form") == 0) & accepted).select("doc_id", "kind", "start", "end")


def _of_kind(kind: Column | None):
    """Turns a span into (kind, start, end)."""
    return lambda s: F.struct((s["kind"] if kind is None else kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))


def _only(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id, base and added (arrays of kind, start,
    end; in code points, end exclusive; by kind as in ``KINDS``, then start).

    NULL and empty texts have none. Rows with one doc_id share their added
    spans. An empty table gives an empty result."""
    found = with_spans(docs)
    base = F.concat(*[F.transform(k, _of_kind(F.lit(k))) for k in KINDS])
    kept = cut(found.select("doc_id", base.alias("base")))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    added = (
        _added(cut(_candidates(found)))
        .distinct()
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.array_sort(F.collect_list(F.struct(order[F.col("kind")].alias("rank"), "start", "end", "kind"))).alias("added"))
        .select("_id", F.transform("added", _of_kind(None)).alias("added"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return kept.join(added, kept["doc_id"] == added["_id"], "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the spans of all ``documents``."""
    rows = personal_data(documents(spark, tables_dir))
    every = F.concat(*[F.array_sort(_only(F.concat("base", "added"), k)) for k in KINDS])
    return rows.select(
        "doc_id",
        *[F.size(_only(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _joined(every).alias("spans"),
    )
