"""The cleaned table that dashboard queries share, published version by version.

``publish_lines`` writes a new version beside the old one and switches readers
over in one step; ``read_lines`` gives every query the same complete table, which
the operators in ``ledgerlens.operators`` take as their input.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.clean import clean_lines, prepare
from ledgerlens.plans.cleaning import DASHBOARD_LINES_SQL
from ledgerlens.schema import CLEAN_COLUMNS, ORDER_LINE_SCHEMA
from ledgerlens.session import new_output_dir
from ledgerlens.sources import versions
from ledgerlens.sources.landing import read_order_lines

PUBLISHED_BEFORE = datetime.datetime(2025, 1, 1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The published lines, in their newest complete version."""
    return versions.read_table(spark, path, clean_lines(spark.createDataFrame([], ORDER_LINE_SCHEMA)).schema)


def publish_lines(lines: DataFrame, path: str, version: int) -> DataFrame:
    """Publish lines as the table's next version and return what changed, one row per row_id.

    change is added, removed or changed; the other columns are the line's in the
    new version, or in the old one if it was removed.
    """
    spark = lines.sparkSession
    versions.create_table(spark, path)
    old = read_lines(spark, path)
    versions.write_parts(lines, versions.row_id_part(), path, version)
    new = read_lines(spark, path)
    old = old.select(F.struct("*").alias("old"), F.col("row_id").alias("old_id"))
    both = new.select(F.struct("*").alias("new"), "row_id").join(old, F.col("row_id") == F.col("old_id"), "full")
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("row_id").isNull(), "removed").otherwise("changed")
    differ = both.where("not (new <=> old)").select(change.alias("change"), F.coalesce("new", "old").alias("line"))
    return differ.select("change", *(f"line.{c}" for c in CLEAN_COLUMNS))


def publish_dashboard_table(spark: SparkSession, tables_dir: str, before: datetime.datetime = PUBLISHED_BEFORE) -> DataFrame:
    """Batch job: publish the dashboard's lines with the deliveries since ``before``, and list what changed.

    The version without these deliveries is published first. Each version has
    its own outlier fences, so a line can come or go without being delivered again.
    """
    path = new_output_dir(spark, "dashboard_table")
    deliveries = read_order_lines(spark, tables_dir)
    publish_lines(prepare(deliveries.where(F.col("loaded_at") < F.lit(before).cast("timestamp_ntz")), "dashboard"), path, 1)
    return publish_lines(prepare(deliveries, "dashboard"), path, 2)


_OLD_SQL = DASHBOARD_LINES_SQL.replace(
    "FROM order_lines", f"FROM (SELECT * FROM order_lines WHERE loaded_at < TIMESTAMP '{PUBLISHED_BEFORE}') order_lines"
)

PUBLISH_DASHBOARD_TABLE_SQL = f"""WITH old AS ({_OLD_SQL}), new AS ({DASHBOARD_LINES_SQL}),
gone AS (SELECT * FROM old EXCEPT SELECT * FROM new), come AS (SELECT * FROM new EXCEPT SELECT * FROM old)
SELECT CASE WHEN row_id IN (SELECT row_id FROM old) THEN 'changed' ELSE 'added' END AS change, * FROM come
UNION ALL SELECT 'removed', * FROM gone WHERE row_id NOT IN (SELECT row_id FROM new)"""
