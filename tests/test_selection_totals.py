"""Sums and distinct orders of saved selections against the lines each selection keeps."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import filters, selection_totals
from tests.compare import assert_same_rows

LINES = (
    "row_id int, order_id string, year int, market string, category string, sub_category string, segment string, "
    "region string, sales decimal(18,4), profit decimal(18,4)"
)
SELECTIONS = (
    "selection_id int, years array<int>, markets array<string>, categories array<string>, sub_categories array<string>, "
    "segments array<string>, sales_min double, sales_max double"
)


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(5)
    rows = [
        (
            i,
            rng.choice([None, "hot", "hot", f"o{rng.randrange(60)}"]),
            rng.choice([2021, 2022]),
            rng.choice(["EU", "US", None]),
            rng.choice(["A", "B"]),
            rng.choice(["x", "y"]),
            "Consumer",
            rng.choice(["North", None]),
            Decimal(rng.randrange(-2, 8)) / 2,
            rng.choice([None, Decimal(rng.randrange(-9, 9))]),
        )
        for i in range(400)
    ]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture(scope="module")
def selections(spark):
    every = [None] * 5
    rows = [
        (1, *every, None, None),
        (2, *every, 1.0, None),
        (3, *every, None, 1.0),
        (4, *every, 1.0, 1.0),
        (5, *every, 2.0, 1.0),
        (6, *every, 0.25, 2.75),
        (7, *every, 99.0, None),
        (8, [2021], ["EU"], None, ["x", "x"], None, -1.0, 2.5),
        (9, None, [], None, None, None, None, None),
        (10, [2022, 1999], None, ["A", "a"], None, None, None, 0.0),
    ]
    return spark.createDataFrame(rows, SELECTIONS)


@pytest.mark.parametrize("keys", [[], ["region"]])
def test_totals_and_orders_are_those_of_the_kept_lines(lines, selections, keys):
    kept = filters.selection_members(lines, selections).groupBy("selection_id", *keys)
    sums = [F.sum("lines"), F.sum("sales"), F.sum("profit")]
    totals = selection_totals.selection_totals(lines, selections, keys, ["sales", "profit"]).groupBy("selection_id", *keys).agg(*sums)
    expected = kept.agg(F.count(F.lit(1)), F.sum("sales"), F.coalesce(F.sum("profit"), F.lit(0))).collect()
    assert {r.selection_id for r in expected} == {1, 2, 3, 4, 6, 8, 10}
    assert_same_rows([tuple(r) for r in totals.collect()], [tuple(r) for r in expected])
    orders = selection_totals.selection_orders(lines, selections, keys)
    assert_same_rows([tuple(r) for r in orders.collect()], [tuple(r) for r in kept.agg(F.count_distinct("order_id")).collect()])


def test_order_ids_are_shuffled_once_for_all_selections(lines, selections):
    plan = selection_totals.selection_orders(lines, selections)._jdf.queryExecution().executedPlan().toString()
    by_selection_and_order = [s for s in plan.splitlines() if "hashpartitioning(selection_id" in s and "order_id" in s]
    assert "hashpartitioning(order_id" in plan and not by_selection_and_order


def test_many_kept_combinations_are_joined_by_a_shuffle(lines, selections, monkeypatch):
    sent = selection_totals.selection_orders(lines, selections).collect()
    monkeypatch.setattr(selection_totals, "BROADCAST_CELLS", 0)
    assert sorted(selection_totals.selection_orders(lines, selections).collect()) == sorted(sent)


def test_no_lines_or_no_selections(lines, selections):
    for some_lines, some_selections in ((lines.limit(0), selections), (lines, selections.limit(0))):
        assert selection_totals.selection_totals(some_lines, some_selections).isEmpty()
        assert selection_totals.selection_orders(some_lines, some_selections).isEmpty()


def test_tasks_that_count_orders_follow_the_lines(lines, selections, monkeypatch):
    expected = sorted(selection_totals.selection_orders(lines, selections).collect())
    monkeypatch.setattr(selection_totals, "TASK_LINES", 1)
    found = selection_totals.selection_orders(lines, selections)
    assert f", {lines.count() + 2})" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(found.collect()) == expected
