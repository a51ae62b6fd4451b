"""Labels that are meant alike but written differently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.measures import SUM_TYPE, money_sum

LABELS = ("ship_mode", "segment", "market", "region", "country", "category", "sub_category")


def label_key(label: Column | str) -> Column:
    """A label in lower case, without white space (of any Unicode kind) at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(label), r"(?U)\s+", " "))


def label_variants(lines: DataFrame, columns: Sequence[str] = LABELS) -> DataFrame:
    """Every label that has another spelling in its column, with the most common spelling and its own lines and sales.

    Lines are added up per combination of labels first, so each line is read
    once and not once per column.
    """
    combined = lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("sales"))
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns))
    labels = combined.select("lines", "sales", F.explode(pairs).alias("of")).where("of.label is not null")
    labels = labels.groupBy("of.column_name", "of.label").agg(F.sum("lines").alias("lines"), F.sum("sales").cast(SUM_TYPE).alias("sales"))
    alike = Window.partitionBy("column_name", label_key("label"))
    usual = F.min_by("label", F.struct(-F.col("lines"), "label")).over(alike)
    found = labels.select("column_name", "label", usual.alias("usual"), "lines", "sales", F.count(F.lit(1)).over(alike).alias("spellings"))
    return found.where("spellings > 1").drop("spellings")
