"""Dashboard jobs: filter lists, the default selection, distributions and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import distribution as dist
from ledgerlens.operators import filters
from ledgerlens.operators import profile
from ledgerlens.operators.clean import materialize
from ledgerlens.operators.clean import shipping_days as with_shipping_days
from ledgerlens.plans import inputs
from ledgerlens.plans.cleaning import DASHBOARD_LINES_SQL, SCRIPT_LINES_SQL, UNFILTERED_DASHBOARD_SQL
from ledgerlens.sources.landing import read_order_lines

# The dashboard's example selection.
DEFAULT_SELECTION = {
    "years": [2023, 2024],
    "markets": ["EU", "US", "APAC"],
    "categories": None,
    "sub_categories": None,
    "segments": ["Consumer", "Corporate"],
    "sales_range": (10.0, 5000.0),
}
CASCADE_CATEGORIES = ["Furniture", "Technology"]


# Filter lists and selections over the unfiltered dashboard table.


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_options(inputs.unfiltered_dashboard(spark, tables_dir))


def cascading_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.cascading_options(inputs.unfiltered_dashboard(spark, tables_dir), CASCADE_CATEGORIES)


def measure_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.measure_bounds(inputs.unfiltered_dashboard(spark, tables_dir), "sales")


def apply_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = filters.apply_filters(inputs.unfiltered_dashboard(spark, tables_dir), **DEFAULT_SELECTION)
    return kept.select("row_id", "year", "market", "category", "sub_category", "segment", "sales", "profit")


def selection_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.selection_status(apply_filters(spark, tables_dir))


# Distributions of the script's cleaned lines.


def percentile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.percentile_bounds(inputs.script_lines(spark, tables_dir, stored=["sales", "profit"]))


def approx_percentile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.percentile_bounds(inputs.script_lines(spark, tables_dir), exact=False)


def percentile_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.percentile_trim(inputs.script_lines(spark, tables_dir, stored=["row_id", "sales", "profit"]))


def sales_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.sales_histogram(inputs.script_lines(spark, tables_dir, stored=["sales"]), "sales", 60)


def shipping_days_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Stored, so that each date text is parsed once and not at every use of its date.
    dates = materialize(inputs.dashboard_lines(spark, tables_dir).select("ship_mode", "order_date", "ship_date"))
    return dist.shipping_days_histogram(with_shipping_days(dates), 30)


def kde_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.kde_curves(inputs.script_lines(spark, tables_dir, stored=["sales", "profit"]))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.box_stats(inputs.script_lines(spark, tables_dir, stored=["category", "profit"]))


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.box_outliers(inputs.script_lines(spark, tables_dir, stored=["row_id", "category", "profit"]))


def approx_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.approx_box_stats(inputs.script_lines(spark, tables_dir))


def scatter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.scatter_sample(inputs.script_lines(spark, tables_dir))


# Profiles of the raw landed table.


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_shape(read_order_lines(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_nulls(read_order_lines(spark, tables_dir))


def profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_describe(read_order_lines(spark, tables_dir))


def approx_profile_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_describe(read_order_lines(spark, tables_dir), exact=False)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = profile.preview_rows(read_order_lines(spark, tables_dir), 3)
    return rows.select("row_id", "order_id", "order_date", "ship_date", "sales", "profit", "loaded_at").orderBy(
        F.asc_nulls_first("loaded_at"), F.asc_nulls_first("row_id")
    )


# Reference SQL (DuckDB dialect) stating what the dashboard jobs return.

_S = f"({SCRIPT_LINES_SQL}) s"
_U = f"({UNFILTERED_DASHBOARD_SQL}) u"

FILTER_OPTIONS_SQL = f"""WITH v AS (
  SELECT DISTINCT 'year' AS dimension, CAST(year AS VARCHAR) AS value, year AS num FROM {_U} WHERE year IS NOT NULL
  UNION ALL SELECT DISTINCT 'market', market, NULL FROM {_U} WHERE market IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category, NULL FROM {_U} WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'segment', segment, NULL FROM {_U} WHERE segment IS NOT NULL)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY num, value COLLATE "C") AS INT) AS position FROM v"""
CASCADING_OPTIONS_SQL = f"""SELECT sub_category, CAST(row_number() OVER (ORDER BY sub_category COLLATE "C") AS INT) AS position
FROM (SELECT DISTINCT sub_category FROM {_U} WHERE sub_category IS NOT NULL AND category IN ('Furniture', 'Technology')) t"""
MEASURE_BOUNDS_SQL = f"SELECT CAST(min(sales) AS DOUBLE) AS min_sales, CAST(max(sales) AS DOUBLE) AS max_sales FROM {_U}"
APPLY_FILTERS_SQL = f"""SELECT row_id, year, market, category, sub_category, segment, sales, profit FROM {_U}
WHERE year IN (2023, 2024) AND market IN ('EU', 'US', 'APAC') AND category IS NOT NULL AND sub_category IS NOT NULL
  AND segment IN ('Consumer', 'Corporate') AND sales BETWEEN 10 AND 5000"""
SELECTION_STATUS_SQL = f"SELECT count(*) = 0 AS empty FROM ({APPLY_FILTERS_SQL}) f"

PERCENTILE_BOUNDS_SQL = f"""WITH q AS (SELECT quantile_cont(CAST(sales AS DOUBLE), 0.01) AS sales_p1, quantile_cont(CAST(sales AS DOUBLE), 0.99) AS sales_p99,
  quantile_cont(CAST(profit AS DOUBLE), 0.01) AS profit_p1, quantile_cont(CAST(profit AS DOUBLE), 0.99) AS profit_p99 FROM {_S})
SELECT *, least(sales_p1, profit_p1) AS range_lo, greatest(sales_p99, profit_p99) AS range_hi FROM q"""
PERCENTILE_TRIM_SQL = f"""WITH q AS ({PERCENTILE_BOUNDS_SQL})
SELECT 'sales' AS measure, row_id, CAST(sales AS DOUBLE) AS value FROM {_S}, q WHERE CAST(sales AS DOUBLE) BETWEEN sales_p1 AND sales_p99
UNION ALL
SELECT 'profit', row_id, CAST(profit AS DOUBLE) FROM {_S}, q WHERE CAST(profit AS DOUBLE) BETWEEN profit_p1 AND profit_p99"""
SALES_HISTOGRAM_SQL = f"""WITH v AS (SELECT value AS v FROM ({PERCENTILE_TRIM_SQL}) t WHERE measure = 'sales'),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 60 AS w FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(CAST(floor((v - lo) / w) AS INT) + 1, 1), 60) END AS bin FROM v, b),
grid AS (SELECT CAST(i AS INT) AS bin FROM range(1, 61) r(i), b WHERE lo IS NOT NULL AND (i = 1 OR hi <> lo))
SELECT grid.bin, CASE WHEN hi = lo THEN lo ELSE lo + (grid.bin - 1) * w END AS bin_lo,
       CASE WHEN hi = lo THEN lo ELSE lo + grid.bin * w END AS bin_hi,
       CAST((SELECT count(*) FROM binned WHERE binned.bin = grid.bin) AS BIGINT) AS count
FROM grid, b"""
SHIPPING_DAYS_HISTOGRAM_SQL = f"""WITH d AS (SELECT ship_mode, greatest(date_diff('day', order_date, ship_date), 0) AS days
  FROM ({DASHBOARD_LINES_SQL}) x WHERE ship_mode IS NOT NULL),
b AS (SELECT min(days) AS mn, max(days) AS mx, CAST(ceil((max(days) - min(days) + 1) / 30.0) AS BIGINT) AS width FROM d),
grid AS (SELECT m.ship_mode, CAST(i AS INT) AS bin FROM (SELECT DISTINCT ship_mode FROM d) m, b,
         range(0, CAST(floor((mx - mn) / width) AS BIGINT) + 1) r(i))
SELECT grid.ship_mode, grid.bin, CAST(mn + grid.bin * width AS INT) AS day_lo, CAST(mn + grid.bin * width + width - 1 AS INT) AS day_hi,
  CAST((SELECT count(*) FROM d WHERE d.ship_mode = grid.ship_mode AND CAST(floor((d.days - mn) / width) AS INT) = grid.bin) AS BIGINT) AS count
FROM grid, b"""


def _box_quartile_sql(p: float) -> str:
    row_pos = f"least(greatest(n * {p} - 0.5, 0), n - 1)"
    pos = f"least(greatest(max(n) * {p} - 0.5, 0), max(n) - 1)"
    lo = f"max(v) FILTER (WHERE k = CAST(floor({row_pos}) AS BIGINT))"
    hi = f"max(v) FILTER (WHERE k = CAST(ceil({row_pos}) AS BIGINT))"
    return f"({lo} + ({pos} - floor({pos})) * ({hi} - {lo}))"


BOX_STATS_SQL = f"""WITH r AS (SELECT category, CAST(profit AS DOUBLE) AS v,
    row_number() OVER (PARTITION BY category ORDER BY profit) - 1 AS k, count(*) OVER (PARTITION BY category) AS n
  FROM {_S} WHERE category IS NOT NULL),
q AS (SELECT category, CAST(max(n) AS BIGINT) AS n, {_box_quartile_sql(0.25)} AS q1, {_box_quartile_sql(0.5)} AS median,
             {_box_quartile_sql(0.75)} AS q3 FROM r GROUP BY category)
SELECT q.category, q.n, q1, median, q3,
  least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
  greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
FROM q JOIN r USING (category) GROUP BY q.category, q.n, q1, median, q3"""
BOX_OUTLIERS_SQL = f"""SELECT s.category, s.row_id, CAST(s.profit AS DOUBLE) AS profit FROM {_S} JOIN ({BOX_STATS_SQL}) b USING (category)
WHERE CAST(s.profit AS DOUBLE) < lower_whisker OR CAST(s.profit AS DOUBLE) > upper_whisker"""

_NUMERIC = ("row_id", "sales", "quantity", "discount", "profit", "shipping_cost", "batch_id")
PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("sales", "discount", "profit", "shipping_cost") else "")
    + f") AS BIGINT) AS missing FROM order_lines"
    for c in (
        "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
        "city", "state", "country", "postal_code", "market", "region", "product_id", "category", "sub_category",
        "product_name", "sales", "quantity", "discount", "profit", "shipping_cost", "order_priority", "batch_id",
        "loaded_at",
    )
)
PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM order_lines) t WHERE v IS NOT NULL AND NOT isnan(v)"""
    for c in _NUMERIC
)
PREVIEW_ROWS_SQL = """SELECT row_id, order_id, order_date, ship_date, sales, profit, loaded_at FROM order_lines
ORDER BY loaded_at, row_id, order_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST LIMIT 3"""
