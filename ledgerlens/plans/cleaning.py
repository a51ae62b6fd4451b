"""Cleaning jobs: the three preparation presets, their audits, and the cleaning steps on their own."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.measures import money_sum
from ledgerlens.operators import clean
from ledgerlens.operators.profile import batch_load_audit as _batch_load_audit
from ledgerlens.operators.profile import cleaning_audit as _cleaning_audit
from ledgerlens.plans import inputs
from ledgerlens.schema import CLEAN_COLUMNS, CLEAN_INPUT
from ledgerlens.session import new_output_dir
from ledgerlens.sources.landing import latest_deliveries, read_order_lines

log = logging.getLogger(__name__)

FENCED = ("row_id", "order_date", "market", "category", "sales", "profit")


@dataclass
class WrittenTable:
    """A table a job wrote, and the counts it reported while writing it."""

    path: str
    report: dict = field(default_factory=dict)


def clean_with_counts(raw: DataFrame, remap: bool) -> tuple[DataFrame, Observation]:
    """Cleaned lines plus an observation of the drop counts, taken in the same pass."""
    latest = latest_deliveries(raw, CLEAN_INPUT)
    flagged = latest.select("*", clean.measures_present(latest).alias("_m"), clean.dates_parse().alias("_d"))
    counts = Observation("cleaning")
    flagged = flagged.observe(
        counts,
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~F.col("_m")).alias("dropped_missing_measures"),
        F.count_if(F.col("_m") & ~F.col("_d")).alias("dropped_unparsed_dates"),
    )
    kept = flagged.where(F.col("_m") & F.col("_d")).drop("_m", "_d")
    return clean.clean_lines(kept, remap=remap), counts


def write_prepared_lines(spark: SparkSession, tables_dir: str, out_path: str, preset: str = "script") -> WrittenTable:
    """Write one preset's cleaned table to ``out_path`` and report its counts.

    script / notebook report the rows dropped for missing measures, then
    for unparsed dates, the rows kept and the order-date range, all
    observed during the write itself. dashboard first writes the script
    table next to ``out_path`` (so the fences read a materialised table,
    not the landing data again), then reports the rows each fence and the
    label filter removed.
    """
    if preset not in clean.PRESETS:
        raise ValueError(f"unknown preset {preset!r}")
    raw = read_order_lines(spark, tables_dir)
    if preset in ("script", "notebook"):
        cleaned, counts = clean_with_counts(raw, remap=preset == "script")
        summary = Observation("summary")
        cleaned = cleaned.observe(
            summary,
            F.count(F.lit(1)).alias("rows"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        cleaned.write.mode("overwrite").parquet(out_path)
        report = {**counts.get, **summary.get}
    else:
        script = write_prepared_lines(spark, tables_dir, out_path + "_script", "script")
        lines = spark.read.parquet(script.path)
        sales_fence = clean.within("sales", *clean.iqr_bounds(lines, "sales"))
        after_sales = lines.where(sales_fence)
        profit_fence = clean.within("profit", *clean.iqr_bounds(after_sales, "profit"))
        fenced = after_sales.where(profit_fence)
        clean.dashboard_label_filter(fenced).write.mode("overwrite").parquet(out_path)
        labels = F.lit(True)
        for c in clean.DASHBOARD_LABELS:
            labels = labels & F.col(c).isNotNull()
        row = lines.agg(
            F.count_if(~sales_fence).alias("removed_by_sales_fence"),
            F.count_if(sales_fence & ~profit_fence).alias("removed_by_profit_fence"),
            F.count_if(sales_fence & profit_fence & ~labels).alias("removed_by_label_filter"),
            F.count_if(sales_fence & profit_fence & labels).alias("rows"),
        ).first()
        report = {**script.report, "script_rows": script.report.get("rows"), **row.asDict()}
    log.info("prepared %s lines at %s: %s", preset, out_path, report)
    return WrittenTable(out_path, report)


def _prepared(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    written = write_prepared_lines(spark, tables_dir, new_output_dir(spark, f"{preset}_lines"), preset)
    return spark.read.parquet(written.path).select(*CLEAN_COLUMNS)


def prepare_script_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: write the summary script's cleaned table and return it."""
    return _prepared(spark, tables_dir, "script")


def prepare_notebook_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: write the notebook's cleaned table (no year remap) and return it."""
    return _prepared(spark, tables_dir, "notebook")


def prepare_dashboard_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: write the dashboard's fenced, label-filtered table and return it."""
    return _prepared(spark, tables_dir, "dashboard")


def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of each row_id, every column as landed."""
    raw = read_order_lines(spark, tables_dir)
    return latest_deliveries(raw).select(*raw.columns)


def parse_mixed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_order_lines(spark, tables_dir).select("row_id", "loaded_at", "order_date", "ship_date")
    return clean.parse_mixed_dates(raw)


def drop_null_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_order_lines(spark, tables_dir)
    return clean.drop_null_measures(raw).select("row_id", "sales", "quantity", "profit", "shipping_cost", "loaded_at")


def drop_unparsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_unparsed_dates(parse_mixed_dates(spark, tables_dir))


def remap_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.remap_years(drop_unparsed_dates(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = inputs.script_lines(spark, tables_dir)
    return lines.select("row_id", "order_date", "year", "month", F.trunc("order_date", "month").alias("month_start"))


def shipping_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = clean.shipping_days(inputs.dashboard_lines(spark, tables_dir))
    return lines.select("row_id", "ship_mode", F.col("shipping_days").cast("int"))


def iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.iqr_filter(inputs.script_lines(spark, tables_dir, stored=FENCED))


def approx_iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sequential sales-then-profit fence with sketch quartiles, for very large tables."""
    return clean.iqr_filter(inputs.script_lines(spark, tables_dir, stored=FENCED), exact=False)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cleaning_audit(read_order_lines(spark, tables_dir))


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batch_load_audit(read_order_lines(spark, tables_dir))


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = inputs.script_lines(spark, tables_dir)
    return lines.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def write_lines_by_year(lines: DataFrame, path: str) -> DataFrame:
    """Write cleaned lines partitioned by year, replacing the folder's content.

    Returns the per-year line counts and exact sales sums, read back from
    the written folder (partition metadata plus one small aggregation).
    """
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    return lines_by_year_counts(lines.sparkSession, path)


def read_lines_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a year-partitioned table back in the cleaned column order."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def lines_by_year_counts(spark: SparkSession, path: str) -> DataFrame:
    written = spark.read.parquet(path)
    return (
        written.groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("lines"), money_sum("sales").alias("sales"))
        .orderBy("year")
    )


def materialize_lines_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: write the cleaned lines partitioned by year; per-year counts."""
    return write_lines_by_year(inputs.script_lines(spark, tables_dir), new_output_dir(spark, "lines_by_year"))


def preset_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, totals and year span of the three presets side by side.

    The notebook keeps unremapped years and the dashboard drops fenced
    outliers and NULL labels, so the presets disagree by design.
    """
    raw = read_order_lines(spark, tables_dir)
    parts = []
    for preset in clean.PRESETS:
        lines = clean.prepare(raw, preset)
        parts.append(
            lines.agg(
                F.lit(preset).alias("preset"),
                F.count(F.lit(1)).cast("long").alias("rows"),
                money_sum("sales").alias("sales"),
                money_sum("profit").alias("profit"),
                F.min(F.year("order_date")).alias("min_year"),
                F.max(F.year("order_date")).alias("max_year"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) stating what the cleaning jobs return, over
# the landed tables registered as views under their own names. Tests run it
# next to the Spark jobs.


def _parsed_date_sql(col: str) -> str:
    """A date text parsed by the accepted layouts, first match winning, else NULL."""
    t = f"trim({col})"
    return f"""CAST(CASE
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        THEN coalesce(try_strptime({t}, '%d-%m-%Y'), try_strptime({t}, '%m-%d-%Y'))
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN coalesce(try_strptime({t}, '%m/%d/%Y'), try_strptime({t}, '%d/%m/%Y'))
      WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_full_match({t}, '[0-9]{{1,2}}[.][0-9]{{1,2}}[.][0-9]{{4}}') THEN try_strptime({t}, '%d.%m.%Y')
      WHEN regexp_full_match({t}, '[0-9]{{1,2}} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{4}}')
        THEN try_strptime({t}, '%d %b %Y')
      WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN try_strptime({t}, '%Y/%m/%d')
    END AS DATE)"""


def remapped_date_sql(col: str) -> str:
    """2011-2014 moved ten years on, 29 February clamped to 28 in a common year."""
    return f"""CASE WHEN year({col}) BETWEEN 2011 AND 2014 THEN
      make_date(CAST(year({col}) + 10 AS INT), CAST(month({col}) AS INT),
                CAST(CASE WHEN month({col}) = 2 AND day({col}) = 29 AND NOT ((year({col}) + 10) % 4 = 0
                          AND ((year({col}) + 10) % 100 <> 0 OR (year({col}) + 10) % 400 = 0))
                     THEN 28 ELSE day({col}) END AS INT))
      ELSE {col} END"""


MEASURES_PRESENT_SQL = """(sales IS NOT NULL AND NOT isnan(sales) AND quantity IS NOT NULL
      AND profit IS NOT NULL AND NOT isnan(profit)
      AND shipping_cost IS NOT NULL AND NOT isnan(shipping_cost))"""

LATEST_DELIVERIES_SQL = """SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1"""


def _cleaned_sql(remap: bool) -> str:
    od = remapped_date_sql("od") if remap else "od"
    sd = remapped_date_sql("sd") if remap else "sd"
    return f"""SELECT row_id, order_id, {od} AS order_date, {sd} AS ship_date, ship_mode, segment, market,
       region, country, category, sub_category,
       CAST(sales AS DECIMAL(18,4)) AS sales, quantity, CAST(profit AS DECIMAL(18,4)) AS profit,
       CAST(shipping_cost AS DECIMAL(18,4)) AS shipping_cost,
       CAST(year({od}) AS INT) AS year, strftime({od}, '%Y-%m') AS month
FROM (
  SELECT *, {_parsed_date_sql("order_date")} AS od, {_parsed_date_sql("ship_date")} AS sd
  FROM ({LATEST_DELIVERIES_SQL}) latest
  WHERE {MEASURES_PRESENT_SQL}
) parsed
WHERE od IS NOT NULL AND sd IS NOT NULL"""


SCRIPT_LINES_SQL = _cleaned_sql(remap=True)
NOTEBOOK_LINES_SQL = _cleaned_sql(remap=False)

UNFILTERED_DASHBOARD_SQL = f"""WITH script AS ({SCRIPT_LINES_SQL}),
sales_q AS (SELECT quantile_cont(CAST(sales AS DOUBLE), 0.25) AS q1,
                   quantile_cont(CAST(sales AS DOUBLE), 0.75) AS q3 FROM script),
after_sales AS (SELECT script.* FROM script, sales_q
  WHERE CAST(sales AS DOUBLE) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
profit_q AS (SELECT quantile_cont(CAST(profit AS DOUBLE), 0.25) AS q1,
                    quantile_cont(CAST(profit AS DOUBLE), 0.75) AS q3 FROM after_sales)
SELECT after_sales.* FROM after_sales, profit_q
WHERE CAST(profit AS DOUBLE) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""

DASHBOARD_LINES_SQL = f"""SELECT * FROM ({UNFILTERED_DASHBOARD_SQL}) fenced
WHERE market IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL AND segment IS NOT NULL"""

IQR_FILTER_SQL = f"""SELECT row_id, order_date, market, category, sales, profit FROM ({UNFILTERED_DASHBOARD_SQL}) t"""

DEDUPE_ORDER_LINES_SQL = LATEST_DELIVERIES_SQL

PARSE_MIXED_DATES_SQL = f"""SELECT row_id, loaded_at, {_parsed_date_sql("order_date")} AS order_date,
       {_parsed_date_sql("ship_date")} AS ship_date FROM order_lines"""

DROP_UNPARSED_DATES_SQL = f"""SELECT * FROM ({PARSE_MIXED_DATES_SQL}) p
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL"""

REMAP_YEARS_SQL = f"""SELECT row_id, loaded_at, {remapped_date_sql("order_date")} AS order_date,
       {remapped_date_sql("ship_date")} AS ship_date FROM ({DROP_UNPARSED_DATES_SQL}) d"""

DROP_NULL_MEASURES_SQL = f"""SELECT row_id, sales, quantity, profit, shipping_cost, loaded_at FROM order_lines
WHERE {MEASURES_PRESENT_SQL}"""

CALENDAR_COLUMNS_SQL = f"""SELECT row_id, order_date, year, month, CAST(date_trunc('month', order_date) AS DATE) AS month_start
FROM ({SCRIPT_LINES_SQL}) s"""

SHIPPING_DAYS_SQL = f"""SELECT row_id, ship_mode, CAST(greatest(date_diff('day', order_date, ship_date), 0) AS INT) AS shipping_days
FROM ({DASHBOARD_LINES_SQL}) d"""

CLEANING_AUDIT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE NOT {MEASURES_PRESENT_SQL}) AS BIGINT) AS dropped_missing_measures,
       CAST(count(*) FILTER (WHERE {MEASURES_PRESENT_SQL} AND (od IS NULL OR sd IS NULL)) AS BIGINT) AS dropped_unparsed_dates,
       CAST(count(*) FILTER (WHERE {MEASURES_PRESENT_SQL} AND od IS NOT NULL AND sd IS NOT NULL) AS BIGINT) AS kept_rows
FROM (SELECT *, {_parsed_date_sql("order_date")} AS od, {_parsed_date_sql("ship_date")} AS sd
      FROM ({LATEST_DELIVERIES_SQL}) l) f"""

BATCH_LOAD_AUDIT_SQL = f"""WITH f AS (
  SELECT row_id, batch_id, loaded_at, {MEASURES_PRESENT_SQL} AS m,
         {_parsed_date_sql("order_date")} IS NOT NULL AND {_parsed_date_sql("ship_date")} IS NOT NULL AS d,
         row_number() OVER (PARTITION BY row_id ORDER BY loaded_at) AS k
  FROM order_lines)
SELECT batch_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE NOT m) AS BIGINT) AS missing_measures,
       CAST(count(*) FILTER (WHERE m AND NOT d) AS BIGINT) AS unparsed_dates
FROM f GROUP BY batch_id"""

DATE_RANGE_SQL = f"""SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(count(*) AS BIGINT) AS rows FROM ({SCRIPT_LINES_SQL}) s"""

MATERIALIZE_LINES_BY_YEAR_SQL = f"""SELECT year, CAST(count(*) AS BIGINT) AS lines, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
FROM ({SCRIPT_LINES_SQL}) s GROUP BY year"""


def _preset_sql(name: str, body: str) -> str:
    return f"""SELECT '{name}' AS preset, CAST(count(*) AS BIGINT) AS rows, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
       CAST(sum(profit) AS DECIMAL(28,4)) AS profit, CAST(min(year(order_date)) AS INT) AS min_year,
       CAST(max(year(order_date)) AS INT) AS max_year FROM ({body}) t"""


PRESET_RECONCILIATION_SQL = " UNION ALL ".join(
    [
        _preset_sql("script", SCRIPT_LINES_SQL),
        _preset_sql("notebook", NOTEBOOK_LINES_SQL),
        _preset_sql("dashboard", DASHBOARD_LINES_SQL),
    ]
)
