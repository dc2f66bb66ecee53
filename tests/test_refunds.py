"""Refunds matched to orders against a plain search for the largest matching.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from courierlake.operators.refunds import propose_orders
from courierlake.plans import settlements
from courierlake.plans.oracles import all_sql, expand
from tests.compare import duckdb_over


def largest_matching(candidates: dict) -> int:
    """Number of refunds that can get an order, by trying to move earlier ones."""
    taken = {}

    def place(refund, tried):
        for order in candidates[refund]:
            if order not in tried:
                tried.add(order)
                if order not in taken or place(taken[order], tried):
                    taken[order] = refund
                    return True
        return False

    return sum(place(r, set()) for r in candidates)


def check(rows, candidates: dict) -> None:
    assert {(r.source_file, r.source_row_number) for r in rows} == set(candidates)
    proposed = [r.proposed_order_id for r in rows if r.proposed_order_id is not None]
    assert len(proposed) == len(set(proposed)) == largest_matching(candidates)
    for r in rows:
        own = candidates[r.source_file, r.source_row_number]
        assert r.candidate_orders == len(own)
        assert r.proposed_order_id is None or r.proposed_order_id in own
        alone = len(own) == 1 and sum(own <= other for other in candidates.values()) == 1
        assert r.match_confidence == ("NONE" if r.proposed_order_id is None else "MEDIUM" if alone else "LOW")


@pytest.mark.parametrize("seed", range(4))
def test_as_many_refunds_as_possible_get_an_order(spark, seed):
    rng = random.Random(seed)
    day = lambda n: dt.date(2025, 9, 1) + dt.timedelta(days=n)
    refunds = [("f", i, Decimal(rng.randrange(3, 6)), day(rng.randrange(20, 60))) for i in range(40)]
    refunds.append(("f", 99, None, day(30)))
    # Some orders were charged several times, also different amounts.
    charges = [(o, Decimal(rng.randrange(3, 6)), day(rng.randrange(60))) for o in range(30) for _ in range(rng.choice([1, 1, 1, 2, 3]))]
    got = propose_orders(
        spark.createDataFrame(refunds, "source_file string, source_row_number long, amount decimal(18,4), day date"),
        spark.createDataFrame(charges + charges[:5], "order_id long, amount decimal(18,4), day date"),
    )
    check(got.collect(), {(f, i): {o for o, c, d in charges if c == a and 1 <= (at - d).days <= 21} for f, i, a, at in refunds})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refunds_of_the_settlement_files(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    sql = expand(settlement_candidates())
    candidates = {}
    for f, n, order in duckdb_over(tables).sql(sql).fetchall():
        candidates.setdefault((f, n), set()).update([] if order is None else [order])
    check(settlements.refund_order_matching(spark, tables).collect(), candidates)


def settlement_candidates() -> str:
    links = all_sql()["refund_linkage"]
    return f"""
        WITH links AS ({links}), {{{{settlement_fact}}}},
        once AS (SELECT source_file, source_row_number, row_number() OVER (
            PARTITION BY settlement_date, reference_id, transaction_id, transaction_type, currency, amount_gross, processor_fee, amount_net,
                original_reference, source_row_number ORDER BY ingested_at, source_file) AS nth FROM settlement_lines_raw),
        lines AS (SELECT *, coalesce(settlement_date, CAST(ingested_at AS DATE)) AS day FROM settle_fact)
        SELECT r.source_file, r.source_row_number, c.order_id FROM lines r
        JOIN links l ON l.source_file = r.source_file AND l.source_row_number = r.source_row_number AND l.link_method = 'UNLINKED'
        JOIN once o ON o.source_file = r.source_file AND o.source_row_number = r.source_row_number AND o.nth = 1
        LEFT JOIN lines c ON NOT c.is_refund AND c.gross_amount = abs(r.gross_amount) AND r.day - c.day BETWEEN 1 AND 21
            AND c.order_id NOT IN (SELECT linked_order_id FROM links WHERE linked_order_id IS NOT NULL)"""
