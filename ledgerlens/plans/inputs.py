"""The analysis tables every job starts from, built from a folder of landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.clean import materialize, prepare, unfiltered_dashboard_lines
from ledgerlens.sources.landing import read_order_lines, read_table
from ledgerlens.sources.selections import read_selections


def script_lines(spark: SparkSession, tables_dir: str, stored: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Cleaned lines as the summary script prepares them (years remapped), with ``extra`` columns of their deliveries.

    ``stored`` names columns to checkpoint, for jobs that read just these in
    several passes (statistics, then the rows they select).
    """
    lines = prepare(read_order_lines(spark, tables_dir), "script", extra=extra)
    return materialize(lines.select(*stored)) if stored else lines


def notebook_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines as the notebook prepares them (years as written)."""
    return prepare(read_order_lines(spark, tables_dir), "notebook")


def dashboard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's lines: script cleaning, both IQR fences, non-NULL labels."""
    return prepare(read_order_lines(spark, tables_dir), "dashboard")


def unfiltered_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's lines before the default label filter (what filter lists show)."""
    return unfiltered_dashboard_lines(read_order_lines(spark, tables_dir))


def selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_selections(spark, tables_dir)


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")
