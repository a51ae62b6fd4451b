"""Summaries of cleaned order lines: totals, margins, pivots, hierarchies, top-k.

All grouping follows two rules: rows whose grouping key is NULL are left out
of that grouping (not of the table), and labels are grouped exactly as
stored, so 'consumer' and 'Consumer' are different groups. Sums of money are
exact decimals; ratios are doubles and NULL on a zero base. Sorting is only
applied to the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import money_sum, ratio_pct
from ledgerlens.operators.clean import materialize

DEFAULT_PIVOT_YEARS = (2021, 2022, 2023, 2024)


def non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def summarize(df: DataFrame, keys: Sequence[str], **measures: Column) -> DataFrame:
    """Group by non-NULL ``keys`` and compute named aggregate columns."""
    return non_null(df, keys).groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def with_margin(df: DataFrame, profit: str = "profit", sales: str = "sales", name: str = "margin") -> DataFrame:
    """Add profit / sales x 100 as a double, NULL when sales is 0."""
    return df.withColumn(name, ratio_pct(profit, sales))


def with_share(df: DataFrame, col: str = "sales", by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Add each row's percentage of the column total (per ``by`` group) on a small result."""
    total = F.sum(col).over(Window.partitionBy(*by)) if by else F.sum(col).over(Window.partitionBy(F.lit(0)))
    return df.withColumn(name, ratio_pct(col, total))


def sales_by_year(df: DataFrame) -> DataFrame:
    """Total sales per order year."""
    return summarize(df, ["year"], total_sales=money_sum("sales")).orderBy("year")


def monthly_sales(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sales per calendar month with the month's first day, in time order."""
    out = (
        non_null(df, [*by, "month"])
        .groupBy(*by, "month", F.trunc("order_date", "month").alias("month_start"))
        .agg(money_sum("sales").alias("sales"))
    )
    return out.select(*by, "month", "month_start", "sales").orderBy(*by, "month_start")


def category_totals(df: DataFrame) -> DataFrame:
    """Sales and profit per category, lowest sales first."""
    out = summarize(df, ["category"], total_sales=money_sum("sales"), total_profit=money_sum("profit"))
    return out.orderBy("total_sales", "category")


def subcategory_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sales and profit per sub-category, highest sales first."""
    out = summarize(df, [*by, "sub_category"], total_sales=money_sum("sales"), total_profit=money_sum("profit"))
    return out.orderBy(*by, F.desc("total_sales"), "sub_category")


def category_subcategory_sales(df: DataFrame) -> DataFrame:
    """Sales per (category, sub-category): category ascending, then sales descending."""
    out = summarize(df, ["category", "sub_category"], sales=money_sum("sales"))
    return out.orderBy("category", F.desc("sales"), "sub_category")


def country_sales(df: DataFrame) -> DataFrame:
    """Sales per country, names as stored."""
    return summarize(df, ["country"], sales=money_sum("sales")).orderBy("country")


def category_year_pivot(df: DataFrame, years: Sequence[int] = DEFAULT_PIVOT_YEARS) -> DataFrame:
    """Category x year matrix of sales; a cell without rows stays NULL."""
    cells = {f"y{y}": money_sum(F.when(F.col("year") == y, F.col("sales"))) for y in years}
    return summarize(df, ["category"], **cells).orderBy("category")


def subcategory_bubble(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sub-category totals plus the absolute sales as bubble size."""
    return subcategory_totals(df, by).withColumn("abs_size", F.abs("total_sales"))


def order_value_by_segment_mode(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (segment, ship mode): distinct orders, sales and sales per distinct order."""
    out = summarize(
        df, [*by, "segment", "ship_mode"], orders=F.count_distinct("order_id"), sales=money_sum("sales")
    )
    return with_order_value(out).orderBy(*by, "segment", "ship_mode")


def with_order_value(totals: DataFrame) -> DataFrame:
    """Add sales per distinct order, NULL without orders."""
    avg = F.when(F.col("orders") > 0, F.col("sales").cast("double") / F.col("orders"))
    return totals.withColumn("avg_order_value", avg)


def segment_order_value_funnel(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per segment, the plain mean of its ship modes' average order values.

    Each ship mode counts once whatever its number of orders (a pooled
    sales / orders would weight them). pct_of_first relates every stage to
    the largest value.
    """
    return order_value_funnel(order_value_by_segment_mode(df, by), by)


def order_value_funnel(per_mode: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The funnel of ``segment_order_value_funnel`` from each ship mode's average order value."""
    funnel = per_mode.groupBy(*by, "segment").agg(F.avg("avg_order_value").alias("value"))
    top = F.max("value").over(Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0)))
    return funnel.withColumn("pct_of_first", F.when(top != 0, F.col("value") / top * 100)).orderBy(
        *by, F.desc("value"), "segment"
    )


def hierarchy(df: DataFrame, path: Sequence[str], measure: str = "sales", by: Sequence[str] = ()) -> DataFrame:
    """Totals at every node of a label path, with the sales-weighted colour value.

    Leaves are exact sums per full path (rows with a NULL path label are
    left out); a parent sums its children. ``color_value`` is
    sum(s^2) / sum(s) over the leaves below a node, NULL when that sum is 0.
    ``level`` is the node depth; labels below it are NULL. There is no
    grand-total node.
    """
    path = list(path)
    leaves = summarize(df, [*by, *path], _s=money_sum(measure))
    leaves = leaves.withColumn("_s2", F.col("_s").cast("double") * F.col("_s").cast("double"))
    level = F.lit(len(path)) - sum((F.grouping(c) for c in path), F.lit(0))
    rolled = leaves.rollup(*by, *path).agg(
        level.alias("level"),
        F.sum("_s").cast("decimal(28,4)").alias(measure),
        F.sum("_s2").alias("_s2"),
    )
    color = F.when(F.col(measure) != 0, F.col("_s2") / F.col(measure).cast("double"))
    return (
        rolled.where(F.col("level") > 0)
        .select(*by, F.col("level").cast("int").alias("level"), *path, measure, color.alias("color_value"))
        .orderBy(*by, "level", *path)
    )


def sales_treemap(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return hierarchy(df, ["market", "category", "sub_category"], by=by)


def market_category_sunburst(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return hierarchy(df, ["market", "category"], by=by)


def segment_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sales, profit, distinct orders and share of sales per segment."""
    out = summarize(
        df,
        [*by, "segment"],
        sales=money_sum("sales"),
        profit=money_sum("profit"),
        orders=F.count_distinct("order_id"),
    )
    return with_share(out, "sales", by).orderBy(*by, "segment")


def segment_year_sales(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return summarize(df, [*by, "year", "segment"], sales=money_sum("sales")).orderBy(*by, "year", "segment")


def segment_category_margin(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    out = summarize(df, [*by, "segment", "category"], sales=money_sum("sales"), profit=money_sum("profit"))
    return with_margin(out).orderBy(*by, "segment", "category")


def shipping_cost_by_mode(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ship mode: mean cost per line, total cost, distinct orders."""
    out = summarize(
        df,
        [*by, "ship_mode"],
        avg_cost=F.sum("shipping_cost").cast("double") / F.when(F.count("shipping_cost") > 0, F.count("shipping_cost")),
        total_cost=money_sum("shipping_cost"),
        orders=F.count_distinct("order_id"),
    )
    return out.orderBy(*by, "ship_mode")


def shipmode_category_margin(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    out = summarize(df, [*by, "ship_mode", "category"], sales=money_sum("sales"), profit=money_sum("profit"))
    return with_margin(out).orderBy(*by, "ship_mode", "category")


def market_margin(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sales, profit and margin per market, lowest sales first."""
    out = summarize(df, [*by, "market"], sales=money_sum("sales"), profit=money_sum("profit"))
    return with_margin(out).orderBy(*by, "sales", "market")


def market_year_sales(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return summarize(df, [*by, "year", "market"], sales=money_sum("sales")).orderBy(*by, "year", "market")


def top_key(totals: DataFrame, key: str, total: str, by: Sequence[str] = ()) -> DataFrame:
    """The key with the largest total (ties to the smallest key) per ``by`` group.

    ``min_by`` over (-total, key) picks the largest total and breaks ties by
    the smaller label, deterministically on any partitioning.
    """
    order = F.struct((-F.col(total)).alias("t"), F.col(key).alias("k"))
    grouped = totals.groupBy(*by) if by else totals.groupBy()
    return grouped.agg(F.min_by(key, order).alias("key"), F.max(total).alias("total"))


def top_by(df: DataFrame, dim: str = "market", measure: str = "profit") -> DataFrame:
    """The non-NULL ``dim`` value with the largest exact ``measure`` sum, and that sum."""
    totals = summarize(df, [dim], _total=money_sum(measure))
    return top_key(totals, dim, "_total")


def top_subcategories(df: DataFrame, k: int = 5) -> DataFrame:
    """The k sub-categories with the highest sales; rank 1 is the highest."""
    totals = summarize(df, ["sub_category"], total_sales=money_sum("sales"), total_profit=money_sum("profit"))
    top = totals.orderBy(F.desc("total_sales"), "sub_category").limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("total_sales"), "sub_category"))
    return top.select(rank.cast("int").alias("rank"), "sub_category", "total_sales", "total_profit").orderBy("rank")


def number_rows(df: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Number rows from 1 in a total order, without funnelling them through one task.

    The rows are range-partitioned and sorted by ``order`` and checkpointed,
    which fixes each row's partition and place in it. A row's number is its
    partition's offset (a running sum over per-partition counts, one row
    per partition) plus its index inside the partition.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    saved = materialize(ordered)
    inside = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    local = saved.select("*", F.spark_partition_id().alias("_part"), (inside + 1).alias("_local"))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.partitionBy(F.lit(0)).orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    numbered = local.join(offsets, "_part").withColumn(name, F.col("_offset") + F.col("_local"))
    return numbered.drop("_part", "_local", "_offset")


def sort_by_order_date(df: DataFrame) -> DataFrame:
    """Every line in order-date order (ties by row_id), numbered from 1."""
    numbered = number_rows(df.select("row_id", "order_date", "sales"), ["order_date", "row_id"])
    return numbered.select(F.col("position").cast("long"), "row_id", "order_date", "sales").orderBy("position")
