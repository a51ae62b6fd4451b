"""Ranks of approximate quantiles, quantiles that never interpolate, and the shape of a table."""

from __future__ import annotations

import random

import numpy as np

from ledgerlens.functions.quantiles import APPROX_ACCURACY, approx_quantiles, quantiles
from ledgerlens.operators.profile import profile_shape

PROBS = {"p1": 0.01, "q1": 0.25, "q3": 0.75, "p99": 0.99}


def _values(spark):
    rng = random.Random(11)
    rows = [(rng.choice("aaab"), round(rng.paretovariate(1), 2)) for _ in range(60_000)]
    return rows, spark.createDataFrame(rows, "g string, v double").repartition(7)


def test_approximate_quantiles_keep_their_rank_error(spark):
    rows, df = _values(spark)
    for row in approx_quantiles(df, "v", PROBS, ["g"]).collect():
        values = np.sort([v for g, v in rows if g == row.g])
        assert row.n == len(values)
        for name, p in PROBS.items():
            first, last = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right")
            allowed = len(values) / APPROX_ACCURACY + 1
            assert first - allowed <= p * len(values) <= last + allowed, (row.g, name)


def test_inverted_cdf_returns_values_of_the_data(spark):
    rows, df = _values(spark)
    for row in quantiles(df, "v", PROBS, ["g"], "inverted_cdf").collect():
        expected = np.quantile([v for g, v in rows if g == row.g], list(PROBS.values()), method="inverted_cdf")
        assert [row[name] for name in PROBS] == list(expected)


def test_profile_shape(spark):
    df = spark.createDataFrame([(1, "x"), (2, None)], "id long, label string")
    assert [tuple(r) for r in profile_shape(df).collect()] == [(1, "id", "bigint", 2, 2), (2, "label", "string", 2, 2)]
