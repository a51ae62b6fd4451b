"""Distribution statistics for charts: percentiles, histograms, densities, boxes, samples.

Everything returns compact tables (bins, grid points, one row per group)
instead of shipping every value to a chart. Trimming bounds over the whole
input come back as two numbers; simple extremes are attached as scalar
subqueries; per-group statistics are joined on the group key, and Spark's
adaptive execution broadcasts them when they are measured small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.clean import materialize, percentile_range, within
from ledgerlens.functions.quantiles import APPROX_ACCURACY, approx_quantiles, join_on, quantiles

KDE_POINTS = 500
KDE_BANDWIDTH = 0.15
# Terms of the series that stands for the values of a bin.
KDE_TERMS = 10
SCATTER_SIZE = 2000
SCATTER_SEED = 42


def percentile_bounds(
    df: DataFrame, cols: Sequence[str] = ("sales", "profit"), lo: float = 0.01, hi: float = 0.99, exact: bool = True
) -> DataFrame:
    """One row: p_lo and p_hi of each column, and the shared axis range.

    range_lo is the least p_lo and range_hi the greatest p_hi. All NULL when
    there are no rows. The columns are stacked into one long table so a
    single quantile computation serves all of them.
    """
    lo_tag, hi_tag = f"p{round(lo * 100)}", f"p{round(hi * 100)}"
    stacked = unpivot_measures(df, cols)
    probs = {"lower": lo, "upper": hi}
    q = (
        quantiles(stacked, "v", probs, by=["measure"])
        if exact
        else approx_quantiles(stacked, "v", probs, by=["measure"])
    )
    cells = []
    for c in cols:
        cells.append(F.max(F.when(F.col("measure") == c, F.col("lower"))).alias(f"{c}_{lo_tag}"))
        cells.append(F.max(F.when(F.col("measure") == c, F.col("upper"))).alias(f"{c}_{hi_tag}"))
    wide = q.groupBy().agg(*cells)
    lows = [F.col(f"{c}_{lo_tag}") for c in cols]
    highs = [F.col(f"{c}_{hi_tag}") for c in cols]
    return wide.select("*", F.least(*lows).alias("range_lo"), F.greatest(*highs).alias("range_hi"))


def unpivot_measures(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Stack measure columns into (by..., extra..., measure, v double), dropping NULL and NaN; each row is read once."""
    kept = [*by, *extra]
    rows = df.select(*kept, *[F.col(c).cast("double").alias(c) for c in cols])
    return rows.unpivot(kept, list(cols), "measure", "v").where(F.col("v").isNotNull() & ~F.isnan("v"))


def trim_to_percentiles(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Rows whose ``col`` lies in [p_lo, p_hi] of the column (values dropped, not capped)."""
    return df.where(within(col, *percentile_range(df, col, lo, hi)))


def percentile_trim(df: DataFrame, cols: Sequence[str] = ("sales", "profit"), key: str = "row_id") -> DataFrame:
    """Long table of trimmed values: (measure, key, value), each column trimmed on its own."""
    parts = [
        trim_to_percentiles(df.select(key, c), c).select(F.lit(c).alias("measure"), key, F.col(c).cast("double").alias("value"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _trim_groups(df: DataFrame, col: str, by: Sequence[str], lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Rows whose ``col`` lies in [p_lo, p_hi] of their group."""
    bounds = quantiles(df, col, {"_lower": lo, "_upper": hi}, by=by).select(*by, "_lower", "_upper")
    return df.join(F.broadcast(bounds), list(by)).where(F.col(col).cast("double").between(F.col("_lower"), F.col("_upper")))


def sales_histogram(df: DataFrame, col: str = "sales", bins: int = 60, trim: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Line counts in ``bins`` equal-width bins from the (trimmed) minimum to maximum.

    Bin b holds [lo + (b-1)·w, lo + b·w), the last bin also holds the
    maximum, and empty bins read 0. A constant column gives one bin. Each
    group of ``by`` has its own range and bins.
    """
    if trim:
        df = _trim_groups(_non_null_keys(df, by), col, by) if by else trim_to_percentiles(df, col)
    values = df.select(*by, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.groupBy(*by).agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = (F.col("lo"), F.col("hi")) if by else (stats.select("lo").scalar(), stats.select("hi").scalar())
    values = values.join(stats, list(by)) if by else values
    width = (hi - lo) / bins
    guess = F.floor((F.col("v") - lo) / width).cast("int") + 1
    # Settle float rounding against the published edges lo + b·w.
    guess = F.when(F.col("v") < lo + (guess - 1) * width, guess - 1).when(F.col("v") >= lo + guess * width, guess + 1).otherwise(guess)
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(guess, F.lit(1)), F.lit(bins)))
    counts = values.groupBy(*by, bin_of.alias("bin")).agg(F.count("*").alias("count"))
    numbers = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    grid = stats.select("*", numbers) if by else df.sparkSession.range(1).select(numbers)
    grid = grid.where((F.col("bin") == 1) | (lo != hi)).where(lo.isNotNull())
    edges = grid.select(
        *by,
        "bin",
        F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width).alias("bin_hi"),
    )
    return (
        edges.join(counts, [*by, "bin"], "left")
        .select(*by, "bin", "bin_lo", "bin_hi", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
        .orderBy(*by, "bin")
    )


def shipping_days_histogram(df: DataFrame, bins: int = 30, by: str = "ship_mode", col: str = "shipping_days", each: Sequence[str] = (), lines: str | None = None) -> DataFrame:
    """Counts of integer days per ``by`` group on bins shared by all groups.

    With mn / mx the least / greatest value, width = ceil((mx - mn + 1) / bins)
    and bin b (from 0) holds [mn + b·width, mn + b·width + width - 1]. Every
    present group gets every bin, 0 when empty. Bins are only shared inside
    a group of the ``each`` columns. ``lines`` names a column that tells how
    many lines a row of ``df`` stands for. The input is read once.
    """
    rows = df.where(F.col(by).isNotNull() & F.col(col).isNotNull()).groupBy(*each, by, F.col(col).cast("long").alias("d"))
    rows = materialize(rows.agg((F.sum(lines) if lines else F.count(F.lit(1))).alias("_lines")))
    stats = rows.groupBy(*each).agg(F.min("d").alias("mn"), F.max("d").alias("mx"))
    mn, mx = (F.col("mn"), F.col("mx")) if each else (stats.select("mn").scalar(), stats.select("mx").scalar())
    rows = rows.join(stats, list(each)) if each else rows
    bounds = ["mn", "mx"] if each else []
    width = F.ceil((mx - mn + 1) / F.lit(bins)).cast("long")
    nbins = F.floor((mx - mn) / width).cast("long") + 1
    counts = rows.groupBy(*each, by, F.floor((F.col("d") - mn) / width).cast("int").alias("bin")).agg(F.sum("_lines").alias("count"))
    modes = rows.select(*each, by, *bounds).distinct()
    all_bins = modes.select(*each, by, *bounds, F.explode(F.sequence(F.lit(0), (nbins - 1).cast("int"))).alias("bin"))
    return (
        all_bins.join(counts, [*each, by, "bin"], "left")
        .select(
            *each,
            by,
            "bin",
            (mn + F.col("bin") * width).cast("int").alias("day_lo"),
            (mn + F.col("bin") * width + width - 1).cast("int").alias("day_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy(*each, by, "bin")
    )


def kde_curves(
    df: DataFrame,
    cols: Sequence[str] = ("sales", "profit"),
    by: Sequence[str] = (),
    points: int = KDE_POINTS,
    bandwidth: float = KDE_BANDWIDTH,
    trim: bool = True,
) -> DataFrame:
    """Gaussian kernel density of each trimmed column on a ``points`` grid.

    Per group of ``by`` and column: p1 and p99 of all values, the n values
    inside [p1, p99], h = bandwidth x their sample standard deviation, grid
    x_i = p1 + i·(p99 - p1)/(points - 1), and
    density(x) = sum_v exp(-((x - v)/h)^2 / 2) / (n·h·sqrt(2·pi)).
    Values are summed up in bins of h/16: with d = (v - middle of the bin)/h,
    a bin keeps the sums of d^k for k < KDE_TERMS, and the sum over its values
    is that Taylor series around its middle, which is exact to about 1e-12 of
    the density. So the values are only added up, and the grid is worked out
    from a few thousand bins per group, whatever the input's size. Groups with
    n < 2 or h = 0 have no rows. ``trim=False`` uses every value and spans the
    grid from the minimum to the maximum. The input is read several times;
    pass stored rows if they are costly to compute.
    """
    by = list(by)
    keys = [*by, "measure"]
    long = unpivot_measures(_non_null_keys(df, by), cols, by)

    if trim:
        bounds = quantiles(long, "v", {"p1": 0.01, "p99": 0.99}, by=keys).select(*keys, "p1", "p99")
    else:
        bounds = materialize(long.groupBy(*keys).agg(F.min("v").alias("p1"), F.max("v").alias("p99")))
    trimmed = long.join(F.broadcast(bounds), keys).where(F.col("v").between(F.col("p1"), F.col("p99")))
    params = trimmed.groupBy(*keys, "p1", "p99").agg(F.count(F.lit(1)).alias("n"), (bandwidth * F.stddev_samp("v")).alias("h"))
    step = ((F.col("p99") - F.col("p1")) / (points - 1)).alias("step")
    params = materialize(params.where(F.col("h") > 0).select("*", step))

    width = F.col("h") / 16
    inside = long.join(F.broadcast(params), keys).where(F.col("v").between(F.col("p1"), F.col("p99")))
    inside = inside.withColumn("_middle", F.col("p1") + (F.floor((F.col("v") - F.col("p1")) / width) + 0.5) * width)
    power, sums = F.lit(1.0), []
    for k in range(KDE_TERMS):
        sums.append(F.sum(power).alias(f"_m{k}"))
        power = power * ((F.col("v") - F.col("_middle")) / F.col("h"))
    bins = inside.groupBy(*keys, "p1", "step", "h", "_middle").agg(*sums).repartition(*keys)
    sums = bins.mapInPandas(
        _kernel_sums(keys, points), schema=f"{', '.join(f'`{k}` {t}' for k, t in _types(bins, keys))}, i int, _k double"
    ).groupBy(*keys, "i").agg(F.sum("_k").alias("_k"))
    grid = params.select(*keys, "p1", "step", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return (
        grid.join(sums, [*keys, "i"], "left")
        .select(
            *keys,
            F.col("i").cast("int").alias("i"),
            (F.col("p1") + F.col("i") * F.col("step")).alias("x"),
            (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density"),
        )
        .orderBy(*keys, "i")
    )


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose grouping keys are all present (a NULL label forms no group)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _types(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str]]:
    kinds = dict(df.dtypes)
    return [(c, kinds[c]) for c in cols]


def _kernel_sums(keys: list[str], points: int):
    """Per Arrow batch: partial Gaussian kernel sums on each group's grid.

    A row is a bin of values with its sums of d^k. With u the distance of a
    grid point from the bin's middle in bandwidths, exp(-(u - d)^2 / 2) is the
    sum of He_k(u)·exp(-u^2 / 2)·d^k / k!, where the Hermite polynomials follow
    from He_{k+1}(u) = u·He_k(u) - k·He_{k-1}(u). Spark adds the partial sums
    of all batches.
    """
    block = 1024

    def run(batches):
        import numpy as np
        import pandas as pd

        grid_index = np.arange(points, dtype=np.float64)
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for group, rows in pdf.groupby(keys, sort=False, dropna=False):
                group = group if isinstance(group, tuple) else (group,)
                p1, step, h = float(rows["p1"].iloc[0]), float(rows["step"].iloc[0]), float(rows["h"].iloc[0])
                grid = p1 + grid_index * step
                total = np.zeros(points)
                for start in range(0, len(rows), block):
                    bins = rows.iloc[start : start + block]
                    u = (grid[:, None] - bins["_middle"].to_numpy()[None, :]) / h
                    before, term = np.zeros_like(u), np.exp(-0.5 * u * u)
                    for k in range(KDE_TERMS):
                        total += term @ (bins[f"_m{k}"].to_numpy() / math.factorial(k))
                        before, term = term, u * term - k * before
                frame = pd.DataFrame({"i": np.arange(points, dtype=np.int32), "_k": total})
                for k, v in zip(keys, group):
                    frame.insert(len(frame.columns) - 2, k, v)
                out.append(frame)
            yield pd.concat(out, ignore_index=True)[[*keys, "i", "_k"]]

    return run


def box_stats(df: DataFrame, col: str = "profit", by: Sequence[str] = ("category",), whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: n, quartiles and whiskers.

    Quartiles interpolate at zero-based rank n·p - 0.5 clamped to [0, n-1]
    (the box-plot convention). The lower whisker is the smallest value at
    or above q1 - 1.5·IQR, never above q1; the upper one the largest value
    at or below q3 + 1.5·IQR, never below q3.
    """
    by = list(by)
    rows = _non_null_keys(df, by)
    q = quantiles(rows, col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, method="midpoint")
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*by, "n", "q1", "median", "q3", (F.col("q1") - whisker * iqr).alias("_lf"), (F.col("q3") + whisker * iqr).alias("_uf"))
    v = F.col(col).cast("double")
    reach = (
        rows.select(*by, v.alias("_v"))
        .join(F.broadcast(fences.select(*by, "_lf", "_uf")), by)
        .groupBy(*by)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lf"), F.col("_v"))).alias("_lw"),
            F.max(F.when(F.col("_v") <= F.col("_uf"), F.col("_v"))).alias("_uw"),
        )
    )
    return (
        fences.join(reach, by)
        .select(
            *by,
            F.col("n").cast("long").alias("n"),
            "q1",
            "median",
            "q3",
            F.least(F.col("_lw"), F.col("q1")).alias("lower_whisker"),
            F.greatest(F.col("_uw"), F.col("q3")).alias("upper_whisker"),
        )
        .orderBy(*by)
    )


def box_outliers(
    df: DataFrame, col: str = "profit", by: Sequence[str] = ("category",), key: str = "row_id", stats: DataFrame | None = None
) -> DataFrame:
    """The rows whose value lies beyond their group's whiskers; ``stats`` takes box statistics that are already known."""
    by = list(by)
    stats = (box_stats(df, col, by) if stats is None else stats).select(*by, "lower_whisker", "upper_whisker")
    v = F.col(col).cast("double")
    return (
        _non_null_keys(df, by)
        .join(F.broadcast(stats), by)
        .where((v < F.col("lower_whisker")) | (v > F.col("upper_whisker")))
        .select(*by, key, v.alias(col))
    )


def approx_box_stats(df: DataFrame, col: str = "profit", by: Sequence[str] = ("category",), accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Sketch quartiles per group (rank error at most n / accuracy), exact n."""
    by = list(by)
    rows = _non_null_keys(df, by)
    q = approx_quantiles(rows, col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=by, accuracy=accuracy)
    return q.select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3").orderBy(*by)


def scatter_sample(
    df: DataFrame,
    n: int = SCATTER_SIZE,
    seed: int = SCATTER_SEED,
    key: str = "row_id",
    cols: Sequence[str] = ("sales", "profit", "category", "sub_category"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Exactly min(n, rows) distinct rows per group of ``by``, drawn without replacement.

    Rows are ranked by a seeded 64-bit hash of their key, which acts as a
    random permutation: the same seed and input give the same rows on any
    partitioning, another seed gives other rows. Spark keeps only the n
    smallest hashes per task before merging (a bounded top-k). With groups,
    rows are first counted by the upper bits of their hash, so that only
    about n rows of a group are sorted.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.select(*by, key, *cols, order.alias("_h"))
    if by:
        slot = F.shiftright("_h", 52)
        slots = ranked.groupBy(*by, slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_c"))
        before = F.sum("_c").over(Window.partitionBy(*by).orderBy("_slot")) - F.col("_c")
        last = slots.withColumn("_before", before).where(F.col("_before") < n).groupBy(*by).agg(F.max("_slot").alias("_last"))
        ranked = join_on(ranked, F.broadcast(materialize(last)), by).where(slot <= F.col("_last")).drop("_last")
        rank = F.row_number().over(Window.partitionBy(*by).orderBy("_h", key))
        picked = ranked.withColumn("_rank", rank).where(F.col("_rank") <= n)
    else:
        picked = ranked.orderBy("_h", key).limit(n)
    out = [*map(F.col, by), F.col(key)]
    for c in cols:
        out.append(F.col(c).cast("double").alias(c) if c in ("sales", "profit") else F.col(c))
    return picked.select(*out)
