"""Items that stand in the same basket, such as products of one order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.clean import materialize

# Items of a basket that one task pairs with each other.
BLOCK_ITEMS = 200


def _pairs(cell: Column) -> Column:
    """All pairs of items (first, second) in order, one from each of the cell's blocks, or both from its only one."""
    left = F.filter("items", lambda x: x["block"] == cell["low"])
    right = F.filter("items", lambda x: x["block"] == cell["high"])

    def with_others(a: Column) -> Column:
        others = F.filter(right, lambda b: (cell["low"] < cell["high"]) | (a["item"] < b["item"]))
        pair = lambda b: F.struct(F.least(a["item"], b["item"]).alias("first"), F.greatest(a["item"], b["item"]).alias("second"))
        return F.transform(others, pair)

    return F.flatten(F.transform(left, with_others))


def bought_together(lines: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every pair of items that share a basket: first, second, baskets, baskets_first, baskets_second, lift.

    An item counts once per basket; rows without a basket or an item are left
    out. lift is how much more often than by chance the two meet.

    A basket is dealt into blocks of about ``block_items`` items, and each pair of
    blocks is a row of its own. So a basket of any size is paired by many tasks,
    while a common one is paired inside a single row, without a join.
    """
    items = lines.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    items = materialize(items)
    sizes = items.groupBy("basket").agg(F.count(F.lit(1)).alias("size"))
    baskets = sizes.count()

    # Only large baskets need their number of blocks, so few rows take part in the join.
    large = sizes.where(F.col("size") > block_items).select("basket", F.ceil(F.col("size") / block_items).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = items.join(large, "basket", "left").select("basket", "item", blocks.alias("blocks"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int"))

    def cell(other: Column) -> Column:
        return F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high"))

    dealt = dealt.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), cell)))
    cells = dealt.groupBy("basket", "cell").agg(F.collect_list(F.struct("block", "item")).alias("items"))
    pairs = cells.select(F.explode(_pairs(F.col("cell"))).alias("pair"))
    pairs = pairs.groupBy("pair.first", "pair.second").agg(F.count(F.lit(1)).alias("baskets"))

    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    for name in ("first", "second"):
        pairs = pairs.join(counts.select(F.col("item").alias(name), F.col("n").alias(f"baskets_{name}")), name)
    chance = F.col("baskets_first").cast("double") * F.col("baskets_second")
    return pairs.select(
        "first", "second", "baskets", "baskets_first", "baskets_second", (F.col("baskets") * F.lit(float(baskets)) / chance).alias("lift")
    )
