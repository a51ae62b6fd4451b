"""What was known when: how later deliveries changed figures that were reported before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import month_text
from ledgerlens.functions.measures import SUM_TYPE
from ledgerlens.operators.clean import cleaned_deliveries


def sales_restatements(deliveries: DataFrame) -> DataFrame:
    """Per load month and order month: lines and sales as then known, and how they differ from the load month before.

    At the end of a load month, the last delivery so far counts for each
    row_id. When a later month brings another one, it withdraws what the former
    counted for and adds its own line; if it fails cleaning, it only withdraws.
    So every delivery is read once, however many load months there are, and the
    changes add up to each month's figures.
    """
    rows = cleaned_deliveries(deliveries).select("row_id", "loaded_at", "ok", "month", "sales")
    rows = rows.withColumn("load_month", month_text("loaded_at"))
    # Only the last delivery of a load month counts; this shrinks the rows before they are shuffled by row_id.
    line = F.when(F.col("ok"), F.struct("month", "sales"))
    latest = rows.groupBy("row_id", "load_month").agg(F.max_by(F.struct(line.alias("line")), "loaded_at").alias("last"))
    versions = Window.partitionBy("row_id").orderBy("load_month")
    latest = latest.select("load_month", F.col("last.line").alias("new"), F.lag("last.line").over(versions).alias("old"))

    def part(sign: int, line: str) -> F.Column:
        amount = F.coalesce(F.col(f"{line}.sales"), F.lit(0).cast("decimal(18,4)"))
        kind = F.struct(F.col(f"{line}.month").alias("month"), F.lit(sign).alias("lines"), (amount * sign).cast(SUM_TYPE).alias("sales"))
        return F.when(F.col(line).isNotNull(), kind)

    changes = latest.select("load_month", F.explode(F.array_compact(F.array(part(-1, "old"), part(1, "new")))).alias("change"))
    changes = changes.groupBy("load_month", "change.month").agg(
        F.sum("change.lines").alias("lines_change"), F.sum("change.sales").cast(SUM_TYPE).alias("sales_change")
    )
    changes = changes.where("lines_change != 0 or sales_change != 0")
    so_far = Window.partitionBy("month").orderBy("load_month")
    return changes.select(
        "load_month",
        "month",
        F.sum("lines_change").over(so_far).alias("lines"),
        F.sum("sales_change").over(so_far).cast(SUM_TYPE).alias("sales"),
        "lines_change",
        "sales_change",
    )
