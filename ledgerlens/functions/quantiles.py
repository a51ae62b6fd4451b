"""Exact and approximate quantiles that scale with the data.

Spark's ``percentile`` is exact but merges a map of every distinct value of
a group inside one task, so a large group exhausts that task's memory. The
exact method here never holds a whole group anywhere:

1. values are counted per group and bin, where bins follow the logarithm of
   the value, so a group has a few thousand at most; the running count tells
   which bins hold the wanted ranks;
2. a bin of one value is an answer already; one with very many lines is cut
   into finer bins, until few enough are left;
3. only the values inside the remaining bins are read again, collapsed to
   (value, count) and ranked.

Tasks keep counts of bins, not values, so their memory does not grow with the
input. The input is read twice; pass stored rows if they are costly to compute.

The interpolation rules are the usual ones on zero-based ranks over the
sorted values: ``linear`` uses rank (n - 1)·p, ``midpoint`` uses n·p - 0.5
clamped to [0, n - 1], and ``inverted_cdf`` takes the smallest value that at
least n·p values don't exceed, so it never interpolates. The others read the values at the floor and ceiling of the
rank and interpolate between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

# How finely values are binned: a hundred bins while they grow by a factor of e.
DEFAULT_ACCURACY = 100_000
# A bin with more values than this is cut into finer ones before its values are ranked.
RANKED_VALUES = 1_000_000
# Up to this many bins with wanted ranks are sent to every worker.
BROADCAST_BINS = 500_000
# Accuracy of the approximate mode: rank error at most n / 10,000.
APPROX_ACCURACY = 10_000


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group keys, a NULL key matching a NULL key (a NULL label is a group too).

    Null-safe equality is still planned as a hash or sort-merge equi-join.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_rk_{k}"))
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _clean_values(df: DataFrame, value: str | Column, by: Sequence[str]) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    v = v.cast("double")
    v = F.nanvl(v, F.lit(None).cast("double"))
    return df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())


def rank_position(n: Column, p: float, method: str) -> Column:
    """Zero-based (fractional) rank of probability ``p`` among ``n`` sorted values."""
    n = n.cast("double")
    if method == "linear":
        return (n - 1) * F.lit(p)
    if method == "midpoint":
        return F.least(F.greatest(n * F.lit(p) - 0.5, F.lit(0.0)), n - 1)
    if method == "inverted_cdf":
        # n * p may miss a whole number by a rounding error.
        return F.greatest(F.ceil(F.round(n * F.lit(p), 6)).cast("double") - 1, F.lit(0.0))
    raise ValueError(f"unknown quantile method {method!r}")


def quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    method: str = "linear",
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    Returns one row per group with ``n`` (non-null, non-NaN values) and one
    double column per entry of ``probs``. Without ``by`` there is exactly one
    row, with NULL quantiles when there are no values. ``accuracy`` is how
    finely values are binned; it changes the work, not the result.
    """
    by = list(by)
    values = _clean_values(df, value, by)
    size = F.signum("_v") * F.log1p(F.abs("_v")) * (accuracy / 1000)
    binned = values.groupBy(*by, F.floor(size).alias("_bin")).agg(*_bin())
    binned = materialize(binned).withColumn("_n", F.sum("_c").over(Window.partitionBy(*by, F.lit(0))))
    positions = {name: rank_position(F.col("_n"), float(p), method) for name, p in probs.items()}
    ranks = F.array_distinct(F.array(*[f(x).cast("long") for x in positions.values() for f in (F.floor, F.ceil)]))
    bins = _holding_ranks(binned.withColumns({"_ranks": ranks, "_first": F.lit(0).cast("long")}), by)

    several = F.col("_lo") < F.col("_hi")
    while not bins.where(several & (F.col("_c") > RANKED_VALUES)).isEmpty():
        large = several & (F.col("_c") > RANKED_VALUES)
        part = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * accuracy)
        finer = _inside(values, bins.where(large), by).groupBy(*by, "_n", "_first", "_ranks", part.alias("_bin")).agg(*_bin())
        bins = _holding_ranks(finer, by, bins.where(~large))

    at_rank = bins.where(~several).select(*by, F.explode("_ranks").alias("_rank"), F.col("_lo").alias("_v"))
    if not bins.where(several).isEmpty():
        counted = _inside(values, bins.where(several), by).groupBy(*by, "_first", "_ranks", "_v").agg(F.count(F.lit(1)).alias("_c"))
        upwards = Window.partitionBy(*by, "_first").orderBy("_v")
        ranked = counted.withColumn("_end", F.col("_first") + F.sum("_c").over(upwards))
        held = F.filter("_ranks", lambda r: (r >= F.col("_end") - F.col("_c")) & (r < F.col("_end")))
        at_rank = at_rank.unionByName(ranked.select(*by, F.explode(held).alias("_rank"), "_v"))
    found = at_rank.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))
    sizes = binned.groupBy(*by).agg(F.coalesce(F.max("_n"), F.lit(0)).alias("_n"))

    def value_at(rank: Column) -> Column:
        return F.try_element_at("_at", rank.cast("long"))

    out = [interpolate(x, value_at(F.floor(x)), value_at(F.ceil(x))).alias(name) for name, x in positions.items()]
    return materialize(join_on(sizes, found, by).select(*by, F.col("_n").alias("n"), *out))


def _bin() -> list[Column]:
    """What is known of a bin: its number of values, the least and the greatest."""
    return [F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")]


def _holding_ranks(bins: DataFrame, by: list[str], others: DataFrame | None = None) -> DataFrame:
    """The bins that hold any of their ``_ranks``, each with the rank of its ``_first`` value, and the ``others``."""
    upwards = Window.partitionBy(*by, "_first").orderBy("_bin")
    end = F.col("_first") + F.sum("_c").over(upwards)
    placed = bins.select(*by, "_n", "_c", "_lo", "_hi", "_ranks", (end - F.col("_c")).alias("_first"))
    held = F.filter("_ranks", lambda r: (r >= F.col("_first")) & (r < F.col("_first") + F.col("_c")))
    placed = placed.withColumn("_ranks", held).where(F.size("_ranks") > 0)
    return materialize(placed if others is None else placed.unionByName(others))


def _inside(values: DataFrame, bins: DataFrame, by: list[str]) -> DataFrame:
    """The values that lie in the bins, with the columns of their bin."""
    bins = F.broadcast(bins) if bins.count() <= BROADCAST_BINS else bins
    return join_on(values, bins, by).where(F.col("_v").between(F.col("_lo"), F.col("_hi")))


def interpolate(pos: Column, lo_value: Column, hi_value: Column) -> Column:
    """Linear interpolation between the values at floor(pos) and ceil(pos)."""
    lo = F.floor(pos)
    hi = F.ceil(pos)
    # Of two equal values the result is that value itself, free of rounding.
    return F.when((lo == hi) | (lo_value == hi_value), lo_value).otherwise(lo_value + (pos - lo) * (hi_value - lo_value))


def approx_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Sketch-based quantiles with rank error at most n / ``accuracy``.

    One aggregation pass with mergeable sketches, so it scales to groups of
    any size; ``n`` is exact.
    """
    by = list(by)
    names = list(probs)
    ps = [float(probs[k]) for k in names]
    values = _clean_values(df, value, by)
    grouped = values.groupBy(*by) if by else values.groupBy()
    stats = grouped.agg(F.count("*").alias("n"), F.percentile_approx("_v", ps, accuracy).alias("_sk"))
    return stats.select(*by, "n", *[F.col("_sk")[t].alias(name) for t, name in enumerate(names)])
