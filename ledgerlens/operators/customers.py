"""Repeat buying and value of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import SUM_TYPE, money_sum
from ledgerlens.functions.quantiles import quantiles
from ledgerlens.operators.clean import materialize

SCORES = 5


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month, and for how much.

    Lines are first added up per customer and month, so a customer with a
    large part of all lines costs no more than others.
    """
    number = (F.year("order_date") * 12 + F.month("order_date")).alias("number")
    monthly = lines.where("customer_id is not null").groupBy("customer_id", number, "month").agg(money_sum("sales").alias("sales"))
    own = Window.partitionBy("customer_id")
    monthly = monthly.select(
        F.min("month").over(own).alias("cohort"), (F.col("number") - F.min("number").over(own)).cast("int").alias("months_after"), "sales"
    )
    cells = monthly.groupBy("cohort", "months_after").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("sales").cast(SUM_TYPE).alias("sales")
    )
    # All customers of a cohort have lines in its first month.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    cells = cells.withColumn("cohort_size", size)
    retention = (F.col("customers") / F.col("cohort_size") * 100).alias("retention")
    return cells.select("cohort", "months_after", "customers", "cohort_size", retention, "sales")


def value_scores(lines: DataFrame) -> DataFrame:
    """Per customer: last order, distinct orders and sales, each scored from 1 (worst) to 5 by the part of customers that do worse.

    A score is 1 + floor(5 x worse / customers), so equal customers score
    alike. It exceeds k just where at least k fifths of the customers are
    worse: where the value lies above the smallest one that k fifths of them
    don't exceed. Twelve such limits, exact quantiles, score any number of
    customers without ranking them all.
    """
    customers = lines.where("customer_id is not null").groupBy("customer_id")
    customers = materialize(
        customers.agg(F.max("order_date").alias("last_order"), F.count_distinct("order_id").alias("orders"), money_sum("sales").alias("sales"))
    )
    measures = {"recency_score": F.unix_date("last_order"), "frequency_score": F.col("orders"), "sales_score": F.col("sales")}
    measures = {name: value.cast("double") for name, value in measures.items()}
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]))
    values = customers.select(pairs.alias("pair")).select("pair.*")
    fifths = {f"limit_{k}": k / SCORES for k in range(1, SCORES)}
    limits = {row["measure"]: [row[k] for k in fifths] for row in quantiles(values, "value", fifths, ["measure"], "inverted_cdf").collect()}

    def score(name: str) -> Column:
        passed = [F.when(measures[name] > limit, 1).otherwise(0) for limit in limits.get(name, [])]
        return sum(passed, F.lit(1)).alias(name)

    latest = F.lit(customers.agg(F.max("last_order")).first()[0]).cast("date")
    days_since = F.datediff(latest, "last_order").alias("days_since")
    return customers.select("customer_id", "last_order", days_since, "orders", "sales", *[score(name) for name in measures])
