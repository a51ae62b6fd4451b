"""The landing table of order lines and its redelivery rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines, every delivery, as stored."""
    return read_table(spark, tables_dir, "order_lines")


def latest_deliveries(
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "row_id",
    order: str = "loaded_at",
) -> DataFrame:
    """Keep, per ``key``, the delivery with the greatest ``order`` value.

    A ``row_number() = 1`` filter over a window per ``key``: Spark plans it
    with a partial per-partition group limit before the shuffle (stale
    copies are dropped map-side) and prunes every column the caller does
    not use down to the scan. Ties on ``order`` are identical copies, so any
    of them is the answer. Only ``columns`` (default: all) are kept.
    """
    keep = [c for c in (columns or lines.columns) if c not in (key, order)]
    latest = Window.partitionBy(key).orderBy(F.col(order).desc())
    ranked = lines.select(key, order, *keep).withColumn("_delivery", F.row_number().over(latest))
    return ranked.where(F.col("_delivery") == 1).drop("_delivery")
