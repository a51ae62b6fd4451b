"""Running totals over sorted groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.quantiles import join_on
from ledgerlens.llm.frames import stored


def running_total(rows: DataFrame, group: Column, order: list[Column], value: Column) -> DataFrame:
    """row (the columns of rows), group, before and total of a whole-numbered value.

    before adds the value over the rows that come earlier in the group, total
    over the whole group. Rows are range-partitioned and sorted once, so a large
    group spreads over many tasks; each task adds up its own rows, and a table
    of one line per task and group adds the rest. A null group is a group too.
    """
    keys = [group.alias("group"), *(c.alias(f"order{i}") for i, c in enumerate(order))]
    names = ["group", *(f"order{i}" for i in range(len(order)))]
    rows = rows.select(F.struct("*").alias("row"), value.cast("long").alias("value"), *keys)
    rows = rows.repartitionByRange(*names).sortWithinPartitions(*names)
    # The upper bits of this number name the task that sorted the row, the lower 33 its place there.
    rows = stored(rows.select("row", "group", "value", F.monotonically_increasing_id().alias("place")), "sorted-rows")
    rows = rows.withColumn("part", F.shiftright("place", 33))

    def earlier(*keys: str, by: str) -> Window:
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    parts = rows.groupBy("group", "part").agg(F.sum("value").alias("sum"))
    parts = parts.select(
        "group",
        "part",
        F.coalesce(F.sum("sum").over(earlier("group", by="part")), F.lit(0)).alias("ahead"),
        F.sum("sum").over(Window.partitionBy("group")).alias("total"),
    )
    inside = F.coalesce(F.sum("value").over(earlier("group", "part", by="place")), F.lit(0))
    rows = join_on(rows.withColumn("inside", inside), parts, ["group", "part"])
    return rows.select("row", "group", (F.col("ahead") + F.col("inside")).alias("before"), "total")
