"""Sums and distinct orders of many saved selections, without a row per selection and line.

A selection keeps label combinations (see ``filters.selection_cells``) and a
range of sales amounts. The bounds of all selections, sorted, cut the amounts
into bands. Lines are summed once per label combination and band, and these
sums are added up from the lowest band on. What a selection keeps of a label
combination is then the running total at its upper bound less the one below
its lower bound: two rows, however many lines lie between.

Distinct orders can't be subtracted. For them, each order's label combinations
and bands are brought together once, by order, and every selection counts the
orders where they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import SUM_TYPE
from ledgerlens.operators.clean import materialize
from ledgerlens.operators.filters import BROADCAST_CELLS, SELECTION_DIMS, selection_cells

# Lines whose orders one task counts for all selections: this bounds its memory.
TASK_LINES = 100_000


def _sales_cuts(selections: DataFrame) -> Column:
    """The selections' distinct sales bounds in ascending order, as one array.

    A lower bound cuts before the lines of its very amount, an upper one after them.
    """
    bounds = F.array(
        F.struct(F.col("sales_min").alias("amount"), F.lit(0).alias("after")),
        F.struct(F.col("sales_max").alias("amount"), F.lit(1).alias("after")),
    )
    cuts = selections.select(F.explode(bounds).alias("cut")).where(F.col("cut.amount").isNotNull())
    return cuts.agg(F.array_sort(F.collect_set("cut"))).scalar()


def _cuts_below(amount: str, after: int) -> Column:
    """How many of the row's ``_cuts`` come before an amount, by binary search."""
    place = F.struct(F.col(amount).cast("double").alias("amount"), F.lit(after).alias("after"))
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(31))])
    return F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get("_cuts", found + step - 1) < place, found + step).otherwise(found)
    )


def _with_band(lines: DataFrame, cuts: Column) -> DataFrame:
    in_range = lines.where(F.col("sales").isNotNull()).withColumn("_cuts", cuts)
    return in_range.withColumn("_band", _cuts_below("sales", 1)).drop("_cuts")


def _banded_cells(lines: DataFrame, selections: DataFrame, cuts: Column, carry: Sequence[str] = ()) -> DataFrame:
    """The label combinations each selection keeps, with its ``_first`` and ``_last`` band."""
    cells = selection_cells(lines, selections, carry).withColumn("_cuts", cuts)
    first = F.when(F.col("_lo").isNull(), 0).otherwise(_cuts_below("_lo", 0) + 1)
    last = F.when(F.col("_hi").isNull(), F.size("_cuts")).otherwise(_cuts_below("_hi", 1))
    banded = cells.select("selection_id", *carry, *SELECTION_DIMS, first.alias("_first"), last.alias("_last"))
    return banded.where(F.col("_first") <= F.col("_last"))


def selection_totals(
    lines: DataFrame,
    selections: DataFrame,
    keys: Sequence[str] = (),
    amounts: Sequence[str] = ("sales",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Number of ``lines`` and exact sums of ``amounts`` per selection, label combination and ``keys``.

    The result has the lines' own column names, so the summaries of
    ``operators.aggregate`` that only add amounts up take it in place of
    lines. Combinations without a line are left out; lines without a sales
    amount are not counted, and any other missing amount adds 0. ``carry``
    names selection columns to keep.
    """
    cuts = _sales_cuts(selections)
    groups = list(dict.fromkeys([*SELECTION_DIMS, *keys]))
    sums = ["lines", *amounts]
    per_band = (
        _with_band(lines, cuts)
        .groupBy(*groups, "_band")
        .agg(F.count(F.lit(1)).alias("lines"), *[F.coalesce(F.sum(a), F.lit(0)).cast(SUM_TYPE).alias(a) for a in amounts])
    )
    upwards = Window.partitionBy(*groups).orderBy("_band")
    running = materialize(
        per_band.select(
            *groups, "_band", F.lead("_band").over(upwards).alias("_next"), *[F.sum(s).over(upwards).alias(s) for s in sums]
        )
    )
    next_band = F.coalesce("_next", F.lit((1 << 31) - 1))
    at_last = (F.col("_band") <= F.col("_last")) & (next_band > F.col("_last"))
    below_first = (F.col("_band") < F.col("_first")) & (next_band >= F.col("_first"))
    kept = (
        running.join(_banded_cells(running, selections, cuts, carry), list(SELECTION_DIMS))
        .where(at_last != below_first)
        .groupBy("selection_id", *carry, *groups)
        .agg(*[F.sum(F.when(at_last, F.col(s)).otherwise(-F.col(s))).alias(s) for s in sums])
        .where(F.col("lines") > 0)
    )
    return kept.select("selection_id", *carry, *groups, "lines", *[F.col(a).cast(SUM_TYPE).alias(a) for a in amounts])


def selection_orders(lines: DataFrame, selections: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL order ids per selection and ``keys``, exactly.

    ``lines`` are read twice; pass stored ones. Order ids are shuffled once
    for all selections: an order's rows share a task, which counts it for
    each selection by itself. A task holds an entry per order and selection,
    so the number of tasks follows the number of lines. Only if the selections keep more than
    BROADCAST_CELLS label combinations does Spark join them by a shuffle.
    """
    cuts = _sales_cuts(selections)
    columns = list(dict.fromkeys(["order_id", *SELECTION_DIMS, *keys, "_band"]))
    tasks = lines.count() // TASK_LINES + 2
    places = _with_band(lines.where(F.col("order_id").isNotNull()), cuts).select(*columns).repartition(tasks, "order_id")
    cells = materialize(_banded_cells(lines, selections, cuts))
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    return (
        places.join(cells, list(SELECTION_DIMS))
        .where(F.col("_band").between(F.col("_first"), F.col("_last")))
        .groupBy("selection_id", *keys)
        .agg(F.count_distinct("order_id").alias("orders"))
    )
