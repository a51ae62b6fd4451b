"""Summary jobs over the cleaned lines: script summaries, dashboard charts, panels and KPI cards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.measures import money_sum
from ledgerlens.operators import aggregate as agg
from ledgerlens.operators import kpi
from ledgerlens.operators.profile import profile_shape
from ledgerlens.plans import inputs
from ledgerlens.plans.cleaning import DASHBOARD_LINES_SQL, SCRIPT_LINES_SQL, clean_with_counts
from ledgerlens.session import new_output_dir
from ledgerlens.sources.landing import read_order_lines

log = logging.getLogger(__name__)


# Summaries of the script's cleaned lines.


def sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sales_by_year(inputs.script_lines(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.monthly_sales(inputs.script_lines(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.category_totals(inputs.script_lines(spark, tables_dir))


def subcategory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.subcategory_totals(inputs.script_lines(spark, tables_dir))


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.country_sales(inputs.script_lines(spark, tables_dir))


def category_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.category_year_pivot(inputs.script_lines(spark, tables_dir))


def subcategory_bubble(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.subcategory_bubble(inputs.script_lines(spark, tables_dir))


def top_subcategories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.top_subcategories(inputs.script_lines(spark, tables_dir), 5)


def sort_by_order_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sort_by_order_date(inputs.script_lines(spark, tables_dir))


def script_report(lines: DataFrame, top_k: int = 5) -> DataFrame:
    """The summary script's printed tables as one long table.

    report 'year': sales per order year; 'category': sales and profit per
    category; 'top_subcategory': the ``top_k`` sub-categories by sales
    (ties to the smaller label) with profit; 'country': sales per country.
    Profit is NULL where the script does not print it.
    """
    null_money = F.lit(None).cast("decimal(28,4)")
    years = agg.summarize(lines, ["year"], sales=money_sum("sales")).select(
        F.lit("year").alias("report"), F.col("year").cast("string").alias("label"), "sales", null_money.alias("profit")
    )
    cats = agg.summarize(lines, ["category"], sales=money_sum("sales"), profit=money_sum("profit")).select(
        F.lit("category").alias("report"), F.col("category").alias("label"), "sales", "profit"
    )
    top = agg.top_subcategories(lines, top_k).select(
        F.lit("top_subcategory").alias("report"),
        F.col("sub_category").alias("label"),
        F.col("total_sales").alias("sales"),
        F.col("total_profit").alias("profit"),
    )
    countries = agg.summarize(lines, ["country"], sales=money_sum("sales")).select(
        F.lit("country").alias("report"), F.col("country").alias("label"), "sales", null_money.alias("profit")
    )
    return years.unionByName(cats).unionByName(top).unionByName(countries)


def script_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary script end to end: profile the raw table, clean it, summarise.

    The profile (shape) and the cleaning drop counts are logged; the
    cleaned lines are written once to the shared folder and read back for
    the five summaries (year, category, top sub-categories, country, and
    the monthly trend that the script also computes), so the landing table
    is read and de-duplicated once.
    """
    raw = read_order_lines(spark, tables_dir)
    shape = profile_shape(raw).select("rows", "columns").first()
    log.info("raw table: %s rows, %s columns", shape["rows"], shape["columns"])
    cleaned, counts = clean_with_counts(raw, remap=True)
    path = new_output_dir(spark, "script_report_lines")
    cleaned.write.parquet(path)
    log.info("cleaning: %s", counts.get)
    lines = spark.read.parquet(path)
    log.info("monthly summary: %s months", agg.monthly_sales(lines).count())
    return script_report(lines)


# Dashboard charts and explore panels over the dashboard's lines.


def category_subcategory_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.category_subcategory_sales(inputs.dashboard_lines(spark, tables_dir))


def order_value_by_segment_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.order_value_by_segment_mode(inputs.dashboard_lines(spark, tables_dir))


def segment_order_value_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.segment_order_value_funnel(inputs.dashboard_lines(spark, tables_dir))


def sales_treemap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.sales_treemap(inputs.dashboard_lines(spark, tables_dir))


def market_category_sunburst(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.market_category_sunburst(inputs.dashboard_lines(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.segment_summary(inputs.dashboard_lines(spark, tables_dir))


def segment_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.segment_year_sales(inputs.dashboard_lines(spark, tables_dir))


def segment_category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.segment_category_margin(inputs.dashboard_lines(spark, tables_dir))


def shipping_cost_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.shipping_cost_by_mode(inputs.dashboard_lines(spark, tables_dir))


def shipmode_category_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.shipmode_category_margin(inputs.dashboard_lines(spark, tables_dir))


def market_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.market_margin(inputs.dashboard_lines(spark, tables_dir))


def market_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.market_year_sales(inputs.dashboard_lines(spark, tables_dir))


def top_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.top_by(inputs.dashboard_lines(spark, tables_dir), "market", "profit")


# KPI cards.


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_summary(inputs.dashboard_lines(spark, tables_dir))


def kpi_sales_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_sales_growth(inputs.dashboard_lines(spark, tables_dir))


def kpi_top_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_top_subcategory(inputs.dashboard_lines(spark, tables_dir))


def kpi_best_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_best_category(inputs.dashboard_lines(spark, tables_dir))


def kpi_profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_profit_margin(inputs.dashboard_lines(spark, tables_dir))


def kpi_top_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.kpi_top_region(inputs.dashboard_lines(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what the summary jobs return.

_S = f"({SCRIPT_LINES_SQL}) s"
_D = f"({DASHBOARD_LINES_SQL}) d"
_SUM = "CAST(sum(sales) AS DECIMAL(28,4))"
_PROFIT = "CAST(sum(profit) AS DECIMAL(28,4))"
_MARGIN = "CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) * 100 END"

SALES_BY_YEAR_SQL = f"SELECT year, {_SUM} AS total_sales FROM {_S} GROUP BY year"
MONTHLY_SALES_SQL = f"""SELECT month, CAST(date_trunc('month', min(order_date)) AS DATE) AS month_start, {_SUM} AS sales
FROM {_S} GROUP BY month"""
CATEGORY_TOTALS_SQL = f"""SELECT category, {_SUM} AS total_sales, {_PROFIT} AS total_profit FROM {_S}
WHERE category IS NOT NULL GROUP BY category"""
SUBCATEGORY_TOTALS_SQL = f"""SELECT sub_category, {_SUM} AS total_sales, {_PROFIT} AS total_profit FROM {_S}
WHERE sub_category IS NOT NULL GROUP BY sub_category"""
SUBCATEGORY_BUBBLE_SQL = f"""SELECT sub_category, total_sales, total_profit, abs(total_sales) AS abs_size
FROM ({SUBCATEGORY_TOTALS_SQL}) t"""
COUNTRY_SALES_SQL = f"SELECT country, {_SUM} AS sales FROM {_S} WHERE country IS NOT NULL GROUP BY country"
CATEGORY_YEAR_PIVOT_SQL = f"""SELECT category,
  CAST(sum(sales) FILTER (WHERE year = 2021) AS DECIMAL(28,4)) AS y2021,
  CAST(sum(sales) FILTER (WHERE year = 2022) AS DECIMAL(28,4)) AS y2022,
  CAST(sum(sales) FILTER (WHERE year = 2023) AS DECIMAL(28,4)) AS y2023,
  CAST(sum(sales) FILTER (WHERE year = 2024) AS DECIMAL(28,4)) AS y2024
FROM {_S} WHERE category IS NOT NULL GROUP BY category"""
TOP_SUBCATEGORIES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, sub_category) AS INT) AS rank,
  sub_category, total_sales, total_profit FROM ({SUBCATEGORY_TOTALS_SQL}) t
QUALIFY rank <= 5"""
SORT_BY_ORDER_DATE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY order_date, row_id) AS BIGINT) AS position,
  row_id, order_date, sales FROM {_S}"""
SCRIPT_SUMMARY_REPORT_SQL = f"""SELECT 'year' AS report, CAST(year AS VARCHAR) AS label, {_SUM} AS sales,
  CAST(NULL AS DECIMAL(28,4)) AS profit FROM {_S} GROUP BY year
UNION ALL SELECT 'category', category, {_SUM}, {_PROFIT} FROM {_S} WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'top_subcategory', sub_category, total_sales, total_profit FROM ({TOP_SUBCATEGORIES_SQL}) t
UNION ALL SELECT 'country', country, {_SUM}, CAST(NULL AS DECIMAL(28,4)) FROM {_S} WHERE country IS NOT NULL GROUP BY country"""

CATEGORY_SUBCATEGORY_SALES_SQL = f"""SELECT category, sub_category, {_SUM} AS sales FROM {_D}
GROUP BY category, sub_category"""
ORDER_VALUE_BY_SEGMENT_MODE_SQL = f"""SELECT segment, ship_mode, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {_SUM} AS sales,
  CASE WHEN count(DISTINCT order_id) > 0 THEN CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) END AS avg_order_value
FROM {_D} WHERE segment IS NOT NULL AND ship_mode IS NOT NULL GROUP BY segment, ship_mode"""
SEGMENT_ORDER_VALUE_FUNNEL_SQL = f"""SELECT segment, avg(avg_order_value) AS value,
  avg(avg_order_value) / max(avg(avg_order_value)) OVER () * 100 AS pct_of_first
FROM ({ORDER_VALUE_BY_SEGMENT_MODE_SQL}) m GROUP BY segment"""


def _hierarchy_sql(path: list[str]) -> str:
    leaves = f"SELECT {', '.join(path)}, sum(sales) AS s FROM {_D} GROUP BY {', '.join(path)}"
    parts = []
    for depth in range(1, len(path) + 1):
        keys = path[:depth]
        cols = [*keys, *[f"CAST(NULL AS VARCHAR) AS {c}" for c in path[depth:]]]
        parts.append(
            f"""SELECT {depth} AS level, {', '.join(cols)}, CAST(sum(s) AS DECIMAL(28,4)) AS sales,
  CASE WHEN sum(s) <> 0 THEN sum(CAST(s AS DOUBLE) * CAST(s AS DOUBLE)) / CAST(sum(s) AS DOUBLE) END AS color_value
FROM ({leaves}) leaves GROUP BY {', '.join(keys)}"""
        )
    return " UNION ALL ".join(parts)


SALES_TREEMAP_SQL = _hierarchy_sql(["market", "category", "sub_category"])
MARKET_CATEGORY_SUNBURST_SQL = _hierarchy_sql(["market", "category"])
SEGMENT_SUMMARY_SQL = f"""SELECT segment, {_SUM} AS sales, {_PROFIT} AS profit, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CASE WHEN sum(sum(sales)) OVER () <> 0 THEN CAST(sum(sales) AS DOUBLE) / CAST(sum(sum(sales)) OVER () AS DOUBLE) * 100 END AS share
FROM {_D} GROUP BY segment"""
SEGMENT_YEAR_SALES_SQL = f"SELECT year, segment, {_SUM} AS sales FROM {_D} GROUP BY year, segment"
SEGMENT_CATEGORY_MARGIN_SQL = f"""SELECT segment, category, {_SUM} AS sales, {_PROFIT} AS profit, {_MARGIN} AS margin
FROM {_D} GROUP BY segment, category"""
SHIPPING_COST_BY_MODE_SQL = f"""SELECT ship_mode, CAST(avg(shipping_cost) AS DOUBLE) AS avg_cost,
  CAST(sum(shipping_cost) AS DECIMAL(28,4)) AS total_cost, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM {_D} WHERE ship_mode IS NOT NULL GROUP BY ship_mode"""
SHIPMODE_CATEGORY_MARGIN_SQL = f"""SELECT ship_mode, category, {_SUM} AS sales, {_PROFIT} AS profit, {_MARGIN} AS margin
FROM {_D} WHERE ship_mode IS NOT NULL GROUP BY ship_mode, category"""
MARKET_MARGIN_SQL = f"""SELECT market, {_SUM} AS sales, {_PROFIT} AS profit, {_MARGIN} AS margin FROM {_D} GROUP BY market"""
MARKET_YEAR_SALES_SQL = f"SELECT year, market, {_SUM} AS sales FROM {_D} GROUP BY year, market"
TOP_BY_SQL = f"""SELECT arg_min(market, (-total, market)) AS key, max(total) AS total
FROM (SELECT market, CAST(sum(profit) AS DECIMAL(28,4)) AS total FROM {_D} WHERE market IS NOT NULL GROUP BY market) t"""


def _kpi_sql(cur: int, prev: int) -> str:
    growth = "coalesce(CASE WHEN {p} <> 0 THEN CAST({c} - {p} AS DOUBLE) / CAST({p} AS DOUBLE) * 100 END, 0.0)"
    margin = "coalesce(CASE WHEN {s} <> 0 THEN CAST({p} AS DOUBLE) / CAST({s} AS DOUBLE) * 100 END, 0.0)"
    return f"""WITH d AS (SELECT * FROM {_D}),
tot AS (SELECT coalesce(sum(sales) FILTER (WHERE year = {cur}), 0) AS cs, coalesce(sum(sales) FILTER (WHERE year = {prev}), 0) AS ps,
               coalesce(sum(profit) FILTER (WHERE year = {cur}), 0) AS cp, coalesce(sum(profit) FILTER (WHERE year = {prev}), 0) AS pp FROM d),
sub AS (SELECT sub_category AS k, sum(sales) AS t, sum(sales) FILTER (WHERE year = {cur}) AS c,
               sum(sales) FILTER (WHERE year = {prev}) AS p FROM d WHERE sub_category IS NOT NULL GROUP BY 1),
top_sub AS (SELECT * FROM sub ORDER BY t DESC, k LIMIT 1),
cat AS (SELECT category AS k, sum(sales) FILTER (WHERE year = {cur}) AS c, sum(sales) FILTER (WHERE year = {prev}) AS p
        FROM d WHERE category IS NOT NULL GROUP BY 1),
best_cat AS (SELECT * FROM cat WHERE c IS NOT NULL ORDER BY c DESC, k LIMIT 1),
reg AS (SELECT region AS k, sum(sales) AS t, sum(sales) FILTER (WHERE year = {cur}) AS c,
               sum(sales) FILTER (WHERE year = {prev}) AS p FROM d WHERE region IS NOT NULL GROUP BY 1),
top_reg AS (SELECT * FROM reg ORDER BY t DESC, k LIMIT 1),
reg_all AS (SELECT sum(t) AS t FROM reg)
SELECT CAST(tot.cs AS DECIMAL(28,4)) AS cur_sales, CAST(tot.ps AS DECIMAL(28,4)) AS prev_sales,
  {growth.format(c="tot.cs", p="tot.ps")} AS sales_growth,
  top_sub.k AS top_subcategory, CAST(coalesce(top_sub.t, 0) AS DECIMAL(28,4)) AS top_subcategory_sales,
  CASE WHEN top_sub.c IS NOT NULL AND top_sub.p IS NOT NULL THEN {growth.format(c="top_sub.c", p="top_sub.p")} ELSE 0.0 END
    AS top_subcategory_growth,
  coalesce(best_cat.k, 'N/A') AS best_category, CAST(coalesce(best_cat.c, 0) AS DECIMAL(28,4)) AS best_category_sales,
  coalesce({growth.format(c="best_cat.c", p="coalesce(best_cat.p, 0)")}, 0.0) AS best_category_growth,
  {margin.format(s="tot.cs", p="tot.cp")} AS cur_margin, {margin.format(s="tot.ps", p="tot.pp")} AS prev_margin,
  {margin.format(s="tot.cs", p="tot.cp")} - {margin.format(s="tot.ps", p="tot.pp")} AS margin_change,
  top_reg.k AS top_region,
  coalesce(CASE WHEN reg_all.t <> 0 THEN CAST(top_reg.t AS DOUBLE) / CAST(reg_all.t AS DOUBLE) * 100 END, 0.0) AS top_region_share,
  CASE WHEN top_reg.c IS NOT NULL AND top_reg.p IS NOT NULL THEN {growth.format(c="top_reg.c", p="top_reg.p")} ELSE 0.0 END
    AS top_region_growth
FROM tot LEFT JOIN top_sub ON true LEFT JOIN best_cat ON true LEFT JOIN top_reg ON true LEFT JOIN reg_all ON true"""


KPI_SUMMARY_SQL = _kpi_sql(2024, 2023)
KPI_SALES_GROWTH_SQL = f"SELECT cur_sales, prev_sales, sales_growth FROM ({KPI_SUMMARY_SQL}) k"
KPI_TOP_SUBCATEGORY_SQL = f"SELECT top_subcategory, top_subcategory_sales, top_subcategory_growth FROM ({KPI_SUMMARY_SQL}) k"
KPI_BEST_CATEGORY_SQL = f"SELECT best_category, best_category_sales, best_category_growth FROM ({KPI_SUMMARY_SQL}) k"
KPI_PROFIT_MARGIN_SQL = f"SELECT cur_margin, prev_margin, margin_change FROM ({KPI_SUMMARY_SQL}) k"
KPI_TOP_REGION_SQL = f"SELECT top_region, top_region_share, top_region_growth FROM ({KPI_SUMMARY_SQL}) k"
