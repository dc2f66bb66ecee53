"""Orders proposed for refunds that name neither their order nor its charge.

A refund may belong to any order that was charged exactly its amount one to
three weeks before and has no refund yet. Several refunds often compete for the
same orders, so they are matched one to one such that as many refunds as possible
get an order.

Refunds of one amount and date are interchangeable, and so are orders with the
same charges. The matching is therefore a flow between such kinds, whose number
depends on amounts and days, not on rows. Kinds that compete, directly or through
others, are solved together; the flow is then dealt out to the numbered rows."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlake.operators.components import connected_groups
from courierlake.operators.ranking import group_row_number
from courierlake.session import ensure_checkpoint_dir

LINE = ["source_file", "source_row_number"]


def most_matches(pairs: list[tuple[str, str]], refunds: dict[str, int], orders: dict[str, int]) -> dict[tuple[str, str], int]:
    """How many refunds of each kind take an order of each kind, so that their sum
    is greatest. ``pairs`` may be matched; the others give the number of each kind.
    Shortest ways to one more match are taken until there are none."""
    flow: dict[tuple[str, str], int] = defaultdict(int)
    takes, taken_by = defaultdict(list), defaultdict(list)
    for r, o in pairs:
        takes[r].append(o)
        taken_by[o].append(r)
    left, free = dict(refunds), dict(orders)
    while True:
        came: dict[tuple[str, str], tuple[str, str] | None] = {("r", r): None for r, n in left.items() if n}
        queue, end = deque(came), None
        while queue and end is None:
            side, kind = node = queue.popleft()
            if side == "r":
                steps = [("o", o) for o in takes[kind]]
            elif free[kind]:
                end = node
                break
            else:
                steps = [("r", r) for r in taken_by[kind] if flow[r, kind]]
            for step in steps:
                if step not in came:
                    came[step] = node
                    queue.append(step)
        if end is None:
            return {pair: n for pair, n in flow.items() if n}
        way = [end]
        while came[way[-1]] is not None:
            way.append(came[way[-1]])
        way.reverse()  # refund, order, refund, ..., order
        steps = list(zip(way, way[1:]))
        amount = min([left[way[0][1]], free[end[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "o")])
        for a, b in steps:
            if a[0] == "r":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[way[0][1]] -= amount
        free[end[1]] -= amount


def _solve(pairs: pd.DataFrame) -> pd.DataFrame:
    """The flow among the kinds of one group, with each pair's first number among
    the refunds and the orders of its kinds."""
    sizes = [dict(zip(pairs[k], pairs[f"{k}s"].tolist())) for k in ("refund_kind", "order_kind")]
    flow = most_matches(sorted(zip(pairs["refund_kind"], pairs["order_kind"])), *sizes)
    used: dict[str, int] = defaultdict(int)
    rows = []
    for (r, o), n in sorted(flow.items()):
        rows.append((r, o, used["r" + r] + 1, used["o" + o] + 1, n))
        used["r" + r] += n
        used["o" + o] += n
    return pd.DataFrame(rows, columns=["refund_kind", "order_kind", "first_refund", "first_order", "matches"])


def propose_orders(refunds: DataFrame, charges: DataFrame, first_day: int = 1, last_day: int = 21) -> DataFrame:
    """``refunds`` (source_file, source_row_number, amount, day) with the number
    of candidate orders, the proposed one and the confidence: MEDIUM where refund
    and order have no other choice, else LOW, NONE without a proposal.

    ``charges`` (order_id, amount, day) are those of orders that may be proposed.
    No order is proposed twice, and no other choice gives more refunds an order."""
    ensure_checkpoint_dir(refunds.sparkSession)
    kind = F.concat_ws("|", F.col("amount").cast("string"), F.col("day").cast("string"))
    asked = refunds.withColumn("refund_kind", kind)
    wanted = asked.groupBy("refund_kind", "amount", "day").agg(F.count(F.lit(1)).alias("refund_kinds"))
    offered = (
        charges.join(wanted.select("amount").distinct(), "amount", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set(F.struct("amount", "day"))).alias("charged"))
        .withColumn("order_kind", F.to_json("charged"))
    )
    kinds = offered.groupBy("order_kind").agg(F.count(F.lit(1)).alias("order_kinds"), F.first("charged").alias("charged"))
    days_before = F.date_diff(F.col("w.day"), F.col("k.day"))
    pairs = (
        kinds.select("order_kind", "order_kinds", F.inline("charged"))
        .alias("k")
        .join(wanted.alias("w"), (F.col("k.amount") == F.col("w.amount")) & days_before.between(first_day, last_day))
        .select("refund_kind", "refund_kinds", "order_kind", "order_kinds")
        .distinct()
        .checkpoint()
    )
    groups = connected_groups(pairs.select(F.concat(F.lit("r"), "refund_kind").alias("a"), F.concat(F.lit("o"), "order_kind").alias("b")))
    together = pairs.withColumn("node", F.concat(F.lit("r"), "refund_kind")).join(groups, "node")
    flow = together.groupBy("group").applyInPandas(
        _solve, "refund_kind string, order_kind string, first_refund long, first_order long, matches long"
    ).checkpoint()

    rivals = pairs.groupBy("order_kind").agg(F.sum("refund_kinds").alias("rivals"))
    choices = pairs.groupBy("refund_kind").agg(F.sum("order_kinds").alias("candidate_orders"))
    numbered = group_row_number(asked, ["refund_kind"], [F.col(c) for c in LINE], out="_nth")
    orders = group_row_number(offered.select("order_id", "order_kind"), ["order_kind"], [F.col("order_id")], out="_order")
    place = F.col("_nth") - F.col("first_refund")
    dealt = (
        numbered.join(flow, "refund_kind")
        .filter((place >= 0) & (place < F.col("matches")))
        .select(*LINE, "order_kind", (F.col("first_order") + place).alias("_order"))
        .join(orders, ["order_kind", "_order"])
        .join(rivals, "order_kind")
        .select(*LINE, F.col("order_id").alias("proposed_order_id"), "rivals")
    )
    only = (F.col("candidate_orders") == 1) & (F.col("rivals") == 1)
    return asked.join(choices, "refund_kind", "left").join(dealt, LINE, "left").select(
        *LINE,
        F.col("amount").alias("refunded_amount"),
        F.coalesce("candidate_orders", F.lit(0)).cast("bigint").alias("candidate_orders"),
        "proposed_order_id",
        F.when(F.col("proposed_order_id").isNull(), "NONE").when(only, "MEDIUM").otherwise("LOW").alias("match_confidence"),
    )


def unlinked_refunds(lines: DataFrame, links: DataFrame, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The inputs of :func:`propose_orders`: refunds that ``links`` could not link,
    each once however often its file was delivered, and the charges of orders that
    no refund is linked to."""
    day = F.coalesce("settlement_date", F.to_date("ingested_at")).alias("day")
    free = fact.filter(~F.col("is_refund") & F.col("order_id").isNotNull() & F.col("gross_amount").isNotNull())
    refunded = links.select(F.col("linked_order_id").alias("order_id")).filter("order_id is not null").distinct()
    charges = free.join(refunded, "order_id", "left_anti").select("order_id", F.col("gross_amount").alias("amount"), day)
    unlinked = links.filter("link_method = 'UNLINKED'").select(*LINE)
    refunds = fact.join(unlinked, LINE, "left_semi").join(lines.select(*LINE), LINE, "left_semi")
    return refunds.select(*LINE, F.abs("gross_amount").alias("amount"), day), charges
