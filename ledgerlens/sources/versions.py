"""Tables whose readers always see one complete version.

A table is cut into parts. Writing puts new files of some parts beside the old
ones, in a folder of their own, and then adds a line per part to the table's
log. That one small write switches readers over; a run that stops before it
leaves the old version as it was. A version number is written once: to repeat
it changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.landing import latest_deliveries

LOG = "part long, version long, rows long, folder string"
# row_ids that share a part. Most deliveries are new lines, so they touch few of the parts.
PART_ROW_IDS = 1_000_000


def row_id_part() -> Column:
    """The part of a table of order lines that a row_id belongs to."""
    return F.floor(F.col("row_id") / PART_ROW_IDS)


def create_table(spark: SparkSession, path: str) -> None:
    """Start a table without rows; one that is there stays as it is."""
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{path}/log")


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG).parquet(f"{path}/log")


def is_written(spark: SparkSession, path: str, version: int) -> bool:
    return not _log(spark, path).where(F.col("version") == version).isEmpty()


def read_table(spark: SparkSession, path: str, schema: StructType | str, parts: Sequence[int] | None = None) -> DataFrame:
    """The newest version of the table, or of some parts."""
    newest = _log(spark, path).groupBy("part").agg(F.max_by(F.struct("rows", "folder"), "version").alias("at"))
    folders = [f"{path}/{r.at.folder}/part={r.part}" for r in newest.collect() if r.at.rows and (parts is None or r.part in parts)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(rows: DataFrame, part: Column, path: str, version: int, parts: Sequence[int] | None = None) -> None:
    """Replace parts of the table (all, if none are named) by rows; part tells where a row belongs."""
    spark = rows.sparkSession
    if is_written(spark, path, version):
        return
    folder = f"data-{uuid.uuid4().hex[:12]}"
    rows.withColumn("part", part.cast("long")).write.partitionBy("part").parquet(f"{path}/{folder}")
    written = spark.read.schema("part long").parquet(f"{path}/{folder}").groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    old = _log(spark, path).select("part").distinct() if parts is None else spark.createDataFrame([(p,) for p in parts], "part long")
    log = written.join(old, "part", "full").select("part", F.lit(version).cast("long").alias("version"), F.coalesce("rows", F.lit(0)).alias("rows"))
    log.withColumn("folder", F.lit(folder)).coalesce(1).write.mode("append").parquet(f"{path}/log")


def upsert(
    rows: DataFrame,
    part: Column,
    path: str,
    version: int,
    key: str,
    order: str,
    derive: Callable[[DataFrame], DataFrame] = lambda newest: newest,
) -> None:
    """Bring rows into the table, which keeps one row per key: that with the greatest order. Only touched parts are rewritten.

    ``derive`` works out the table's columns, key and order among them, from the
    newest row of each key. It runs after the shuffle by key, so costly
    expressions are spread over all tasks even if the rows come in one large file.
    """
    spark = rows.sparkSession
    if is_written(spark, path, version):
        return
    rows = derive(latest_deliveries(rows, key=key, order=order)).persist()
    parts = [r[0] for r in rows.select(part.cast("long")).distinct().collect()]
    if parts:
        merged = read_table(spark, path, rows.schema, parts).unionByName(rows)
        write_parts(latest_deliveries(merged, key=key, order=order), part, path, version, parts)
    rows.unpersist()
