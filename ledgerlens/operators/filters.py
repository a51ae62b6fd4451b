"""Dashboard filters: offered options, user selections, and many saved selections at once.

A selection names, per dimension, the labels to keep: ``None`` keeps every
non-NULL label, an empty list keeps nothing, and labels match exactly (case
and spaces included). The sales range is inclusive, an open bound being
NULL.

Evaluating many saved selections at once avoids one pass per selection:
the distinct label cells (year, market, category, sub-category, segment) of
the lines are matched to the selections with an equi-join on the year, then
each selection's cells are joined back to the lines. The work grows with
the rows each selection keeps; sums and counts avoid that as well, see
``selection_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

SELECTION_DIMS = ("year", "market", "category", "sub_category", "segment")
# Dimension name in the lines -> list column in the saved selections.
SELECTION_LISTS = {
    "year": "years",
    "market": "markets",
    "category": "categories",
    "sub_category": "sub_categories",
    "segment": "segments",
}
OPTION_DIMS = ("year", "market", "category", "segment")
# Up to this many kept label combinations (some 100 bytes each) are sent to every worker.
BROADCAST_CELLS = 500_000
_ALL = -1  # year key standing for "every year" when a selection's list is NULL


def filter_options(df: DataFrame, dims: Sequence[str] = OPTION_DIMS) -> DataFrame:
    """Sorted distinct non-NULL values per filter dimension, with their position.

    Years sort numerically and are shown as four digits; labels sort in
    binary string order.
    """
    parts = []
    for d in dims:
        sort_key = F.col(d).cast("long") if d == "year" else F.lit(None).cast("long")
        parts.append(
            df.where(F.col(d).isNotNull())
            .select(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), sort_key.alias("_num"))
            .distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("dimension").orderBy("_num", "value")
    return out.select("dimension", "value", F.row_number().over(w).cast("int").alias("position")).orderBy(
        "dimension", "position"
    )


def cascading_options(
    df: DataFrame, selected: Sequence[str] | None, parent: str = "category", child: str = "sub_category"
) -> DataFrame:
    """Distinct non-NULL ``child`` values under the ``selected`` parents, ranked."""
    rows = df.where(F.col(child).isNotNull())
    rows = rows.where(F.col(parent).isNotNull()) if selected is None else rows.where(F.col(parent).isin(list(selected)))
    w = Window.partitionBy(F.lit(0)).orderBy(child)
    return rows.select(child).distinct().select(child, F.row_number().over(w).cast("int").alias("position")).orderBy(
        "position"
    )


def measure_bounds(df: DataFrame, col: str = "sales") -> DataFrame:
    """Lowest and highest value of a measure, as doubles (NULL on no rows)."""
    return df.agg(F.min(col).cast("double").alias(f"min_{col}"), F.max(col).cast("double").alias(f"max_{col}"))


def _member(col: str, values: Sequence | None) -> Column:
    if values is None:
        return F.col(col).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(col).isin(list(values))


def apply_filters(
    df: DataFrame,
    years: Sequence[int] | None = None,
    markets: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    sub_categories: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
    sales_range: tuple[float | None, float | None] | None = None,
) -> DataFrame:
    """Keep lines passing every membership test and the inclusive sales range."""
    cond = (
        _member("year", years)
        & _member("market", markets)
        & _member("category", categories)
        & _member("sub_category", sub_categories)
        & _member("segment", segments)
    )
    if sales_range is not None:
        lo, hi = sales_range
        if lo is not None:
            cond = cond & (F.col("sales") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("sales") <= F.lit(hi))
    return df.where(cond)


def selection_status(df: DataFrame) -> DataFrame:
    """One row: ``empty`` is true exactly when the frame has no rows."""
    return df.limit(1).agg((F.count("*") == 0).alias("empty"))


def _list_member(dim: str) -> Column:
    lst = F.col(f"_sel_{SELECTION_LISTS[dim]}")
    return lst.isNull() | F.coalesce(F.array_contains(lst, F.col(dim)), F.lit(False))


def selection_cells(lines: DataFrame, selections: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(selection_id, label cell, sales bounds) for every cell a selection keeps.

    Cells are the distinct label combinations present in ``lines`` (their
    number depends on the label domains, not on the row count). A cell joins
    its selections on the year, with a NULL year list expanded to the
    every-year key, and the other dimensions are checked against the lists.
    """
    cells = lines.select(*SELECTION_DIMS).where(
        F.col("year").isNotNull()
        & F.col("market").isNotNull()
        & F.col("category").isNotNull()
        & F.col("sub_category").isNotNull()
        & F.col("segment").isNotNull()
    ).distinct()
    cell_keys = cells.select("*", F.explode(F.array(F.col("year").cast("int"), F.lit(_ALL))).alias("_ykey"))
    sel = selections.select(
        "selection_id",
        *carry,
        *[F.col(c).alias(f"_sel_{c}") for c in SELECTION_LISTS.values()],
        F.col("sales_min").alias("_lo"),
        F.col("sales_max").alias("_hi"),
        F.explode(F.array_distinct(F.coalesce(F.col("years"), F.array(F.lit(_ALL))))).alias("_ykey"),
    )
    matched = cell_keys.join(sel, "_ykey")
    cond = F.lit(True)
    for d in SELECTION_DIMS[1:]:
        cond = cond & _list_member(d)
    return matched.where(cond).select("selection_id", *carry, *SELECTION_DIMS, "_lo", "_hi")


def selection_members(lines: DataFrame, selections: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every (selection_id, line) pair where the saved selection keeps the line.

    ``carry`` names selection columns (such as cur_year) to keep on each pair.
    The pairs stay a plan: they are many times the lines, so reading stored
    lines again costs less than storing the pairs.
    """
    cells = materialize(selection_cells(lines, selections, carry))
    if cells.count() <= BROADCAST_CELLS:
        cells = F.broadcast(cells)
    kept = lines.join(cells, list(SELECTION_DIMS))
    in_range = (F.col("_lo").isNull() | (F.col("sales") >= F.col("_lo"))) & (
        F.col("_hi").isNull() | (F.col("sales") <= F.col("_hi"))
    )
    return kept.where(in_range).drop("_lo", "_hi")


def cascading_options_per_selection(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per saved selection, the sub-categories its category list offers, ranked.

    Only the category list applies (NULL = every non-NULL category, empty =
    none). Pairs come from an equi-join of each selection's exploded
    category list with the distinct (category, sub-category) pairs.
    """
    pairs = lines.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull()).select(
        "category", "sub_category"
    ).distinct()
    all_key = "\u0000all"
    pair_keys = pairs.select("sub_category", F.explode(F.array(F.col("category"), F.lit(all_key))).alias("_ckey"))
    sel = selections.select(
        "selection_id", F.explode(F.coalesce(F.col("categories"), F.array(F.lit(all_key)))).alias("_ckey")
    )
    found = pair_keys.join(sel, "_ckey").select("selection_id", "sub_category").distinct()
    w = Window.partitionBy("selection_id").orderBy("sub_category")
    return found.select(
        "selection_id", "sub_category", F.row_number().over(w).cast("int").alias("position")
    ).orderBy("selection_id", "position")
