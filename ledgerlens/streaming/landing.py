"""Streaming jobs over the landing folder of order-line files.

Load batches arrive as Parquet files in a landing folder. Two kinds of jobs keep
derived tables current:

* ``start_upsert_lines``: the cleaned table, one row per row_id. Each
  micro-batch rewrites the parts of the table that its row_ids belong to, and
  readers switch to them in one step (``sources.versions``). A row_id whose
  newest delivery fails cleaning stays in the table as a marked row, which
  ``read_upserted`` leaves out.
* ``start_running_totals``: totals per group (month, or year and market)
  that stay exact under redelivery. What each row_id's newest delivery adds to
  the totals is a table of its own, kept like the cleaned one; every
  micro-batch adds it up again.

Progress is kept in the checkpoint folder and every write carries its
micro-batch's number: stopping and restarting resumes where it stopped, and a
replayed micro-batch changes nothing, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.functions.measures import money_sum
from ledgerlens.operators.clean import cleaned_deliveries
from ledgerlens.schema import CLEAN_COLUMNS, ORDER_LINE_SCHEMA
from ledgerlens.sources import versions

TOTALS = "lines long, sales decimal(28,4)"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 64) -> DataFrame:
    """Order-line files of the landing folder as an unbounded stream, oldest files first."""
    return (
        spark.readStream.schema(ORDER_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def _start(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_upsert_lines(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 64, available_now: bool = True
) -> StreamingQuery:
    """Start the cleaned-table upsert."""
    versions.create_table(spark, table_dir)

    def write_epoch(deliveries: DataFrame, epoch_id: int) -> None:
        versions.upsert(deliveries, versions.row_id_part(), table_dir, epoch_id, "row_id", "loaded_at", cleaned_deliveries)

    stream = landing_stream(spark, landing_dir, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(write_epoch), checkpoint_dir, available_now)


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cleaned table, without rows whose newest delivery failed."""
    schema = cleaned_deliveries(spark.createDataFrame([], ORDER_LINE_SCHEMA)).schema
    return versions.read_table(spark, table_dir, schema).where("ok").select(*CLEAN_COLUMNS)


def contributions(deliveries: DataFrame, keys: dict[str, Column], key_types: dict[str, str]) -> DataFrame:
    """What each delivery adds to the totals: its group and its cleaned sales.

    ``keys`` maps group column names to expressions over the cleaned
    delivery columns. A delivery that fails cleaning adds nothing, but still
    replaces an older one.
    """
    groups = [expr.cast(key_types[name]).alias(name) for name, expr in keys.items()]
    return cleaned_deliveries(deliveries).select("row_id", "loaded_at", "ok", *groups, "sales")


def totals_of(lines: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per group, the number of row_ids in it and their exact sales."""
    valid = F.col("ok")
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    return lines.where(valid).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), money_sum("sales").alias("sales"))


def start_running_totals(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    keys: dict[str, Column],
    key_types: dict[str, str],
    files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a running-totals job; every micro-batch writes a new version of the (small) result table."""
    for name in ("lines", "totals"):
        versions.create_table(spark, f"{result_dir}/{name}")

    def write_totals(deliveries: DataFrame, epoch_id: int) -> None:
        def added(newest: DataFrame) -> DataFrame:
            return contributions(newest, keys, key_types)

        versions.upsert(deliveries, versions.row_id_part(), f"{result_dir}/lines", epoch_id, "row_id", "loaded_at", added)
        lines = versions.read_table(spark, f"{result_dir}/lines", added(deliveries).schema)
        versions.write_parts(totals_of(lines, keys), F.lit(0), f"{result_dir}/totals", epoch_id, [0])

    stream = landing_stream(spark, landing_dir, files_per_trigger)
    return _start(stream.writeStream.foreachBatch(write_totals), checkpoint_dir, available_now)


def _read_totals(spark: SparkSession, result_dir: str, key_types: dict[str, str]) -> DataFrame:
    schema = ", ".join([*[f"{k} {t}" for k, t in key_types.items()], TOTALS])
    return versions.read_table(spark, f"{result_dir}/totals", schema)


def month_keys() -> dict[str, Column]:
    """Group keys of the monthly trend: the month and its first day."""
    return {"month": F.col("month"), "month_start": F.trunc("order_date", "month")}


def market_year_keys() -> dict[str, Column]:
    """Group keys of sales per order year and market."""
    return {"year": F.col("year"), "market": F.col("market")}


MONTH_TYPES = {"month": "string", "month_start": "date"}
MARKET_YEAR_TYPES = {"year": "int", "market": "string"}


def read_monthly_sales(spark: SparkSession, result_dir: str) -> DataFrame:
    totals = _read_totals(spark, result_dir, MONTH_TYPES)
    return totals.select("month", "month_start", "sales").orderBy("month_start")


def read_market_year_sales(spark: SparkSession, result_dir: str) -> DataFrame:
    totals = _read_totals(spark, result_dir, MARKET_YEAR_TYPES)
    return totals.select("year", "market", "sales").orderBy("year", "market")
