"""Year-over-year comparison for every year in the data: KPI cards, and what drove the change in sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import SUM_TYPE, growth, money_sum, ratio_pct_or_zero
from ledgerlens.operators.clean import materialize
from ledgerlens.operators.kpi import KPI_COLUMNS, kpi_summary

DIMENSIONS = ("market", "region", "category", "sub_category", "segment")


def kpi_summary_per_year(lines: DataFrame) -> DataFrame:
    """The five KPI cards of every year whose preceding year has lines too.

    Lines are summed once per year and label combination; each pair of years
    then reads these sums. Only the list of years comes to Spark's driver.
    """
    cells = lines.groupBy("year", "sub_category", "category", "region")
    cells = materialize(cells.agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit")))
    years = {row["year"] for row in cells.select("year").distinct().collect()}
    pairs = [F.struct(F.lit(y).alias("cur_year"), F.lit(y - 1).alias("prev_year")) for y in sorted(years) if y - 1 in years]
    none = F.array().cast("array<struct<cur_year:int,prev_year:int>>")
    cells = cells.select("*", F.inline(F.array(*pairs) if pairs else none))
    return kpi_summary(cells, "cur_year", "prev_year", by=["cur_year", "prev_year"]).select("cur_year", "prev_year", *KPI_COLUMNS)


def growth_contributions(lines: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Per year, dimension and label: sales of the year and the one before, growth, and its part in total growth.

    ``contribution`` is the label's change in percent of all sales of the
    preceding year, so the labels of a dimension add up to total growth. Years
    without a preceding one have no rows, and neither have NULL labels.
    """
    cells = lines.groupBy("year", *dimensions).agg(money_sum("sales").alias("sales"))
    # The total is one more dimension, with a single label.
    labels = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("label")) for d in dimensions]
    total = F.struct(F.lit("").alias("dimension"), F.lit("").alias("label"))
    yearly = cells.select("year", "sales", F.inline(F.array(total, *labels))).where("label is not null")
    yearly = yearly.groupBy("year", "dimension", "label").agg(F.sum("sales").cast(SUM_TYPE).alias("sales"))

    # Each sum counts for its own year, and as the base of the next.
    roles = F.array(
        F.struct(F.col("year").alias("cur_year"), F.col("sales").alias("cur"), F.lit(None).cast(SUM_TYPE).alias("prev")),
        F.struct((F.col("year") + 1).alias("cur_year"), F.lit(None).cast(SUM_TYPE).alias("cur"), F.col("sales").alias("prev")),
    )
    compared = yearly.select("dimension", "label", F.inline(roles)).groupBy("cur_year", "dimension", "label")
    compared = compared.agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    year = Window.partitionBy("cur_year")
    is_total = F.col("dimension") == ""
    compared = compared.withColumns(
        {"all_cur": F.max(F.when(is_total, F.col("cur"))).over(year), "all_prev": F.max(F.when(is_total, F.col("prev"))).over(year)}
    )
    zero = F.lit(0).cast(SUM_TYPE)
    cur, prev = F.coalesce("cur", zero), F.coalesce("prev", zero)
    return compared.where(~is_total & F.col("all_cur").isNotNull() & F.col("all_prev").isNotNull()).select(
        "cur_year",
        "dimension",
        "label",
        cur.alias("cur_sales"),
        prev.alias("prev_sales"),
        growth(cur, prev).alias("growth"),
        ratio_pct_or_zero(cur - prev, "all_prev").alias("contribution"),
    )
