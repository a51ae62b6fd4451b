"""Monthly sales of the coming year, with a test on the last known one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.measures import SUM_TYPE, money_sum, money_sum_or_zero
from ledgerlens.operators.clean import materialize


def monthly_forecast(lines: DataFrame, by: Sequence[str], last_year: int) -> DataFrame:
    """Per group of ``by`` and month of ``last_year`` and the year after: actual sales and their forecast.

    A group's forecast is its sales of the year before, dealt to the months
    as all groups together sold in all earlier years. A single group's months
    are noisy, so the common season serves it better than its own. Each year
    is forecast only from the years before it, so the rows of ``last_year``
    show how far forecasts are off. Lines with a NULL label or a later date
    are left out; actual sales are 0 in a month without lines, and NULL in
    the year to come.
    """
    known = lines.where(F.col("year") <= last_year).dropna(subset=list(by))
    # A few numbers per group, read twice below.
    monthly = materialize(known.groupBy(*by, "year", F.month("order_date").alias("number")).agg(money_sum("sales").alias("sales")))
    years = (last_year, last_year + 1)
    season = {year: [0.0] * 12 for year in years}
    before = [F.sum(F.when(F.col("year") < year, F.col("sales"))).alias(str(year)) for year in years]
    for row in monthly.groupBy("number").agg(*before).collect():
        for year in years:
            season[year][row["number"] - 1] = max(float(row[str(year)] or 0), 0.0)

    def month(year: int, number: int) -> Column:
        total = sum(season[year])
        share = season[year][number - 1] / total if total else 1 / 12
        actual = F.col(f"actual_{number}") if year == last_year else F.lit(None).cast(SUM_TYPE)
        forecast = F.greatest(F.col(f"before_{year}").cast("double") * share, F.lit(0.0))
        return F.struct(F.lit(f"{year}-{number:02}").alias("month"), actual.alias("actual"), forecast.alias("forecast"))

    def sales(condition: Column) -> Column:
        return money_sum_or_zero(F.when(condition, F.col("sales")))

    groups = monthly.groupBy(*by).agg(
        *[sales(F.col("year") == year - 1).alias(f"before_{year}") for year in years],
        *[sales((F.col("year") == last_year) & (F.col("number") == n)).alias(f"actual_{n}") for n in range(1, 13)],
    )
    months = F.explode(F.array(*[month(year, n) for year in years for n in range(1, 13)]))
    return groups.select(*by, months.alias("_month")).select(*by, "_month.*")
