"""The five period-comparison KPI cards of the dashboard.

All five come from one scan: lines are first summed per (group, year,
sub-category, category, region), then a grouping-sets aggregation per
group of ``by`` over (), sub-category, category and region takes
conditional sums for the current and previous year. A second aggregation over that small
result picks the winners. The missing-year rules differ between cards on
purpose and are kept apart:

* sales growth: no previous-year rows gives 0; previous rows without
  current rows give -100;
* top sub-category and top region: best over all selected years; growth is
  0 unless the winner has rows in both years;
* best category: best in the current year only; 'N/A', 0, 0 when there is
  no current-year row; growth 0 when it has no previous-year rows;
* profit margin: 0 for a year whose sales total is 0 or missing.

Ties on a total go to the smallest label; NULL labels never win.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import SUM_TYPE, growth, ratio_pct_or_zero
from ledgerlens.schema import CUR_YEAR, PREV_YEAR

KPI_COLUMNS = (
    "cur_sales",
    "prev_sales",
    "sales_growth",
    "top_subcategory",
    "top_subcategory_sales",
    "top_subcategory_growth",
    "best_category",
    "best_category_sales",
    "best_category_growth",
    "cur_margin",
    "prev_margin",
    "margin_change",
    "top_region",
    "top_region_share",
    "top_region_growth",
)

_DIMS = ("sub_category", "category", "region")


def _year_value(v: int | str) -> Column:
    return F.col(v) if isinstance(v, str) else F.lit(v)


def period_totals(df: DataFrame, cur: int | str = CUR_YEAR, prev: int | str = PREV_YEAR, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: totals overall and per sub-category, category and region.

    ``level`` names the grouping ('all' or the dimension); ``label`` is the
    dimension value. Current- and previous-year sums are NULL when that year
    has no rows, which the cards read as "absent".
    """
    by = list(by)
    year_cols = [v for v in (cur, prev) if isinstance(v, str)]
    # Pre-aggregate to one row per (group, year, dimension labels) so the
    # grouping-sets expansion below works on totals, not on lines.
    cells = df.groupBy(*by, *dict.fromkeys(year_cols), "year", *_DIMS).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    is_cur = F.col("year") == _year_value(cur)
    is_prev = F.col("year") == _year_value(prev)
    base = cells.select(
        *by,
        *_DIMS,
        "sales",
        "profit",
        is_cur.alias("_is_cur"),
        is_prev.alias("_is_prev"),
    )
    sets = [by] + [[*by, d] for d in _DIMS]
    grouped = base.groupingSets(sets, *by, *_DIMS).agg(
        F.sum("sales").cast(SUM_TYPE).alias("total"),
        F.sum(F.when(F.col("_is_cur"), F.col("sales"))).cast(SUM_TYPE).alias("cur_s"),
        F.sum(F.when(F.col("_is_prev"), F.col("sales"))).cast(SUM_TYPE).alias("prev_s"),
        F.sum(F.when(F.col("_is_cur"), F.col("profit"))).cast(SUM_TYPE).alias("cur_p"),
        F.sum(F.when(F.col("_is_prev"), F.col("profit"))).cast(SUM_TYPE).alias("prev_p"),
        *[F.grouping(d).alias(f"_g_{d}") for d in _DIMS],
    )
    level = F.lit("all")
    label = F.lit(None).cast("string")
    for d in _DIMS:
        level = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(level)
        label = F.when(F.col(f"_g_{d}") == 0, F.col(d)).otherwise(label)
    out = grouped.select(*by, level.alias("level"), label.alias("label"), "total", "cur_s", "prev_s", "cur_p", "prev_p")
    return out.where((F.col("level") == "all") | F.col("label").isNotNull())


def kpi_summary(
    df: DataFrame,
    cur: int | str = CUR_YEAR,
    prev: int | str = PREV_YEAR,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
) -> DataFrame:
    """The five KPI cards as one typed row per group of ``by``.

    ``cur`` and ``prev`` are years, or names of columns holding each row's
    years (constant within a group). Without ``by`` the result has exactly
    one row, also on empty input. ``groups`` (a frame with the ``by``
    columns) lists groups that must appear even when they have no rows;
    they get the empty-input values.
    """
    by = list(by)
    totals = period_totals(df, cur, prev, by)
    lvl = F.col("level")

    def pick(level: str, value: Column, order_total: Column, extra: Column | None = None) -> Column:
        cond = lvl == level
        if extra is not None:
            cond = cond & extra
        order = F.when(cond, F.struct((-order_total).alias("t"), F.col("label").alias("k")))
        return F.min_by(value, order)

    sub_growth = F.when(F.col("cur_s").isNotNull() & F.col("prev_s").isNotNull(), growth("cur_s", "prev_s")).otherwise(0.0)
    cat_growth = growth("cur_s", F.coalesce(F.col("prev_s"), F.lit(0)))
    has_cur = F.col("cur_s").isNotNull()
    grouped = totals.groupBy(*by) if by else totals.groupBy()
    raw = grouped.agg(
        F.max(F.when(lvl == "all", F.col("cur_s"))).alias("_cur_s"),
        F.max(F.when(lvl == "all", F.col("prev_s"))).alias("_prev_s"),
        F.max(F.when(lvl == "all", F.col("cur_p"))).alias("_cur_p"),
        F.max(F.when(lvl == "all", F.col("prev_p"))).alias("_prev_p"),
        pick("sub_category", F.col("label"), F.col("total")).alias("top_subcategory"),
        pick("sub_category", F.col("total"), F.col("total")).alias("top_subcategory_sales"),
        pick("sub_category", sub_growth, F.col("total")).alias("top_subcategory_growth"),
        pick("category", F.col("label"), F.col("cur_s"), has_cur).alias("best_category"),
        pick("category", F.col("cur_s"), F.col("cur_s"), has_cur).alias("best_category_sales"),
        pick("category", cat_growth, F.col("cur_s"), has_cur).alias("best_category_growth"),
        pick("region", F.col("label"), F.col("total")).alias("top_region"),
        pick("region", F.col("total"), F.col("total")).alias("_top_region_total"),
        pick("region", sub_growth, F.col("total")).alias("top_region_growth"),
        F.sum(F.when(lvl == "region", F.col("total"))).alias("_region_total"),
    )
    if groups is not None:
        raw = groups.select(*by).join(raw, by, "left")
    zero = F.lit(0).cast(SUM_TYPE)
    cur_sales = F.coalesce(F.col("_cur_s"), zero)
    prev_sales = F.coalesce(F.col("_prev_s"), zero)
    cur_margin = ratio_pct_or_zero(F.coalesce(F.col("_cur_p"), zero), cur_sales)
    prev_margin = ratio_pct_or_zero(F.coalesce(F.col("_prev_p"), zero), prev_sales)
    return raw.select(
        *by,
        cur_sales.alias("cur_sales"),
        prev_sales.alias("prev_sales"),
        growth(cur_sales, prev_sales).alias("sales_growth"),
        F.col("top_subcategory"),
        F.coalesce(F.col("top_subcategory_sales"), zero).alias("top_subcategory_sales"),
        F.coalesce(F.col("top_subcategory_growth"), F.lit(0.0)).alias("top_subcategory_growth"),
        F.coalesce(F.col("best_category"), F.lit("N/A")).alias("best_category"),
        F.coalesce(F.col("best_category_sales"), zero).alias("best_category_sales"),
        F.coalesce(F.col("best_category_growth"), F.lit(0.0)).alias("best_category_growth"),
        cur_margin.alias("cur_margin"),
        prev_margin.alias("prev_margin"),
        (cur_margin - prev_margin).alias("margin_change"),
        F.col("top_region"),
        ratio_pct_or_zero("_top_region_total", "_region_total").alias("top_region_share"),
        F.coalesce(F.col("top_region_growth"), F.lit(0.0)).alias("top_region_growth"),
    )


def kpi_sales_growth(df: DataFrame, cur: int = CUR_YEAR, prev: int = PREV_YEAR) -> DataFrame:
    return kpi_summary(df, cur, prev).select("cur_sales", "prev_sales", "sales_growth")


def kpi_top_subcategory(df: DataFrame, cur: int = CUR_YEAR, prev: int = PREV_YEAR) -> DataFrame:
    return kpi_summary(df, cur, prev).select("top_subcategory", "top_subcategory_sales", "top_subcategory_growth")


def kpi_best_category(df: DataFrame, cur: int = CUR_YEAR, prev: int = PREV_YEAR) -> DataFrame:
    return kpi_summary(df, cur, prev).select("best_category", "best_category_sales", "best_category_growth")


def kpi_profit_margin(df: DataFrame, cur: int = CUR_YEAR, prev: int = PREV_YEAR) -> DataFrame:
    return kpi_summary(df, cur, prev).select("cur_margin", "prev_margin", "margin_change")


def kpi_top_region(df: DataFrame, cur: int = CUR_YEAR, prev: int = PREV_YEAR) -> DataFrame:
    return kpi_summary(df, cur, prev).select("top_region", "top_region_share", "top_region_growth")
