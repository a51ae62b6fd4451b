"""Jobs over the raw CSV export files: reading, ingestion with quarantine, audits, and the combined table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clean
from ledgerlens.plans import inputs
from ledgerlens.schema import CLEAN_INPUT
from ledgerlens.session import new_output_dir
from ledgerlens.sources import exports
from ledgerlens.sources.landing import latest_deliveries, read_order_lines

log = logging.getLogger(__name__)

READ_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "segment",
    "market",
    "region",
    "country",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "profit",
    "shipping_cost",
    "file_id",
)
LINE_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "city",
    "state",
    "country",
    "postal_code",
    "market",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
    "shipping_cost",
    "order_priority",
    "file_id",
)
ALL_SOURCES_COLUMNS = (
    "row_id",
    "source",
    "order_id",
    "order_date",
    "ship_date",
    "market",
    "category",
    "sub_category",
    "segment",
    "sales",
    "profit",
    "shipping_cost",
    "year",
)


def read_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_sales_csv(inputs.export_files(spark, tables_dir)).select(*READ_COLUMNS)


def write_export_landing(files: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse exports once into a table under path; the good lines, the quarantine and the counts per file.

    Files delivered twice are read once. Good and malformed records share a
    table, as a folder for each would have every record sorted before it is
    written. The counts (file_id, records, good, quarantined) are a table of
    their own beside the records.
    """
    spark = files.sparkSession
    distinct = exports.distinct_files(files)
    parsed = exports.typed_records(files, distinct)
    parsed.write.parquet(f"{path}/records")
    records = spark.read.schema(parsed.schema).parquet(f"{path}/records")
    counts = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("malformed")).alias("good"),
        F.count_if("malformed").alias("quarantined"),
    )
    counts = distinct.select("file_id").join(counts, "file_id", "left").na.fill(0, ["records", "good", "quarantined"])
    counts.write.parquet(f"{path}/counts")
    return exports.good_lines(records), exports.quarantine(records), spark.read.parquet(f"{path}/counts")


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: parse the export files into a landing table and return its good lines."""
    out = new_output_dir(spark, "export_landing")
    lines, _, _ = write_export_landing(inputs.export_files(spark, tables_dir), out)
    log.info("export files ingested under %s", out)
    return lines.select(*LINE_COLUMNS)


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_file_audit(inputs.export_files(spark, tables_dir))


def combined_lines(landed: DataFrame, exported: DataFrame) -> DataFrame:
    """Latest landed delivery per row_id plus export lines (latest file per row_id), with their source."""
    cols = [c for c in CLEAN_INPUT if c != "row_id"]
    landing = latest_deliveries(landed, CLEAN_INPUT).select("row_id", *cols, F.lit("landing").alias("source"))
    export = (
        exported.groupBy("row_id")
        .agg(F.max(F.struct("file_id", *cols)).alias("_r"))
        .select("row_id", *[F.col(f"_r.{c}").alias(c) for c in cols], F.lit("export").alias("source"))
    )
    both = landing.unionByName(export)
    # A row_id in both sources keeps its landed line.
    ranked = both.groupBy("row_id").agg(F.max(F.struct((F.col("source") == "landing").alias("_p"), *cols, "source")).alias("_r"))
    return ranked.select("row_id", *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.source").alias("source"))


def prepare_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: clean landed and exported lines together; drop counts per source are logged."""
    exported = exports.good_lines(exports.typed_records(inputs.export_files(spark, tables_dir)))
    both = combined_lines(read_order_lines(spark, tables_dir), exported)
    flagged = both.select("*", clean.measures_present(both).alias("_m"), clean.dates_parse().alias("_d"))
    counts = Observation("sources")
    metrics = []
    for src in ("landing", "export"):
        is_src = F.col("source") == src
        metrics += [
            F.count_if(is_src).alias(f"{src}_rows"),
            F.count_if(is_src & ~F.col("_m")).alias(f"{src}_dropped_missing_measures"),
            F.count_if(is_src & F.col("_m") & ~F.col("_d")).alias(f"{src}_dropped_unparsed_dates"),
        ]
    flagged = flagged.observe(counts, *metrics)
    kept = flagged.where(F.col("_m") & F.col("_d")).drop("_m", "_d")
    cleaned = clean.calendar_columns(clean.money_columns(clean.remap_years(clean.parse_mixed_dates(kept))))
    out = new_output_dir(spark, "all_sources")
    cleaned.select(*ALL_SOURCES_COLUMNS).write.parquet(out)
    log.info("combined table at %s: %s", out, counts.get)
    return spark.read.parquet(out)
