"""Jobs that evaluate every saved dashboard selection at once.

Each selection filters the dashboard's lines the way the dashboard's
sidebar does. Tables of sums and counts come from ``selection_totals``, which
adds lines up before it meets the selections. Only the tables that need single
values (box plots, density curves, histograms, samples) read the (selection,
line) pairs of ``filters.selection_members``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.measures import money_sum
from ledgerlens.operators import aggregate as agg
from ledgerlens.operators import distribution as dist
from ledgerlens.operators import filters, kpi
from ledgerlens.operators.clean import materialize, shipping_days
from ledgerlens.operators.kpi import KPI_COLUMNS
from ledgerlens.operators.selection_totals import selection_orders, selection_totals
from ledgerlens.plans import inputs
from ledgerlens.plans.cleaning import DASHBOARD_LINES_SQL, UNFILTERED_DASHBOARD_SQL
from ledgerlens.session import new_output_dir

log = logging.getLogger(__name__)

SEL = ["selection_id"]
PANELS = {
    "segment": "Segment Analysis",
    "shipping": "Shipping Analysis",
    "market": "Market Breakdown",
}
# The tables that only a view with this panel open has.
PANEL_TABLES = {
    "segment": ("segment_panel", "segment_year_sales", "segment_category_margin"),
    "shipping": ("shipping_panel", "shipping_days_histogram", "shipmode_category_margin"),
    "market": ("market_panel", "market_year_sales", "market_category_sunburst"),
}


def _members(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The (selection, line) pairs with sales and the named measures of the lines.

    Measures are stored as the doubles that distributions are computed from, as
    there are many more pairs than lines to convert.
    """
    lines = inputs.dashboard_lines(spark, tables_dir).select(*filters.SELECTION_DIMS, "sales", *columns)
    lines = lines.withColumns({c: F.col(c).cast("double") for c in ("sales", *columns)})
    return filters.selection_members(materialize(lines), inputs.selections(spark, tables_dir))


def _order_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Stored dashboard lines with what totals and distinct orders need."""
    return materialize(inputs.dashboard_lines(spark, tables_dir).select("order_id", *filters.SELECTION_DIMS, "sales", *columns))


def with_panel(selections: DataFrame, panel: str) -> DataFrame:
    return selections.where(F.col("panel") == PANELS[panel])


def _with_orders(table: DataFrame, lines: DataFrame, selections: DataFrame, keys: list[str]) -> DataFrame:
    """Add each row's number of distinct orders."""
    found = table.join(selection_orders(lines, selections, keys), [*SEL, *keys], "left")
    return found.withColumn("orders", F.coalesce("orders", F.lit(0)).cast("long"))


def selection_sizes(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per selection: lines kept, distinct orders, exact sales, and whether it is empty."""
    sizes = selection_totals(lines, selections).groupBy("selection_id").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    out = selections.select("selection_id").join(sizes, "selection_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    return (
        _with_orders(out, lines, selections, [])
        .select(
            "selection_id",
            "lines",
            "orders",
            F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(28,4)").alias("sales"),
            (F.col("lines") == 0).alias("empty"),
        )
        .orderBy("selection_id")
    )


def dashboard_selection_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection_sizes(_order_lines(spark, tables_dir), inputs.selections(spark, tables_dir))


def selection_kpis(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """The five KPI cards per selection, each with its own current and previous year."""
    totals = selection_totals(lines, selections, ["region"], ["sales", "profit"], carry=["cur_year", "prev_year"])
    cards = kpi.kpi_summary(totals, "cur_year", "prev_year", by=SEL, groups=selections)
    return cards.select("selection_id", *KPI_COLUMNS).orderBy("selection_id")


def dashboard_kpis_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection_kpis(inputs.dashboard_lines(spark, tables_dir), inputs.selections(spark, tables_dir))


def cascading_options_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.cascading_options_per_selection(inputs.unfiltered_dashboard(spark, tables_dir), inputs.selections(spark, tables_dir))


def selection_months(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Sales per selection and calendar month."""
    by_month = lines.withColumn("order_date", F.trunc("order_date", "month"))
    return agg.monthly_sales(selection_totals(by_month, selections, ["month", "order_date"]), by=SEL)


def monthly_sales_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection_months(inputs.dashboard_lines(spark, tables_dir), inputs.selections(spark, tables_dir))


def kde_curves_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.kde_curves(_members(spark, tables_dir, "profit"), by=SEL)


def box_stats_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dist.box_stats(_members(spark, tables_dir, "profit"), by=[*SEL, "category"])


def shipping_panel(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per selection and ship mode: mean cost per line, total cost, distinct orders."""
    keys = ["ship_mode"]
    totals = selection_totals(lines, selections, keys, ["shipping_cost"])
    costs = agg.summarize(totals, [*SEL, *keys], total_cost=money_sum("shipping_cost"), lines=F.sum("lines"))
    table = _with_orders(costs, lines, selections, keys)
    avg_cost = (F.col("total_cost").cast("double") / F.col("lines")).alias("avg_cost")
    return table.select(*SEL, *keys, avg_cost, "total_cost", "orders").orderBy(*SEL, *keys)


def shipping_panel_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _order_lines(spark, tables_dir, "ship_mode", "shipping_cost")
    return shipping_panel(lines, with_panel(inputs.selections(spark, tables_dir), "shipping"))


def market_panel_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    selections = with_panel(inputs.selections(spark, tables_dir), "market")
    totals = selection_totals(inputs.dashboard_lines(spark, tables_dir), selections, amounts=["sales", "profit"])
    return agg.market_margin(totals, by=SEL)


def segment_panel(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per selection and segment: sales, profit, distinct orders and share of the selection's sales."""
    keys = ["segment"]
    totals = selection_totals(lines, selections, amounts=["sales", "profit"])
    sums = agg.summarize(totals, [*SEL, *keys], sales=money_sum("sales"), profit=money_sum("profit"))
    table = agg.with_share(_with_orders(sums, lines, selections, keys), "sales", SEL)
    return table.select(*SEL, *keys, "sales", "profit", "orders", "share").orderBy(*SEL, *keys)


def segment_panel_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_panel(_order_lines(spark, tables_dir, "profit"), with_panel(inputs.selections(spark, tables_dir), "segment"))


def order_values(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Per selection, segment and ship mode: distinct orders, sales, and sales per distinct order."""
    keys = ["segment", "ship_mode"]
    sales = agg.summarize(selection_totals(lines, selections, ["ship_mode"]), [*SEL, *keys], sales=money_sum("sales"))
    table = _with_orders(sales, lines, selections, keys).select(*SEL, *keys, "orders", "sales")
    return agg.with_order_value(table).orderBy(*SEL, *keys)


def refresh_tables(lines: DataFrame, selections: DataFrame) -> dict[str, DataFrame]:
    """Every table one dashboard view needs, for all selections at once.

    The KPI cards, the charts (monthly trend, category x sub-category bars,
    category x year heat map, profit box plot with its outliers, scatter
    sample, sales histogram with sales and profit density curves,
    sub-category bubbles, country map, order-value funnel, market hierarchy)
    and the three tables of each selection's open explore panel. Pass stored
    ``lines``: each table reads the columns it needs.
    """
    segment, shipping, market = (with_panel(selections, p) for p in ("segment", "shipping", "market"))
    values = lines.select("row_id", *filters.SELECTION_DIMS, "sales", "profit")
    members = filters.selection_members(values, selections)
    totals = materialize(selection_totals(lines, selections, amounts=["sales", "profit"]))
    in_segment, in_market = (totals.join(s.select(*SEL), SEL, "left_semi") for s in (segment, market))
    box = materialize(dist.box_stats(members, by=[*SEL, "category"]))
    per_mode = materialize(order_values(lines, selections))
    return {
        "kpi_cards": selection_kpis(lines, selections),
        "monthly_sales": selection_months(lines, selections),
        "category_subcategory_sales": agg.summarize(totals, [*SEL, "category", "sub_category"], sales=money_sum("sales")),
        "category_year_sales": agg.summarize(totals, [*SEL, "category", "year"], sales=money_sum("sales")),
        "country_sales": agg.summarize(
            selection_totals(lines, selections, ["country"]), [*SEL, "country"], sales=money_sum("sales")
        ),
        "box_stats": box,
        "box_outliers": dist.box_outliers(members, by=[*SEL, "category"], stats=box),
        "kde_curves": dist.kde_curves(members, by=SEL),
        "order_value_by_segment_mode": per_mode,
        "market_category_sales": agg.summarize(
            totals, [*SEL, "market", "category", "sub_category"], sales=money_sum("sales")
        ),
        "scatter_sample": dist.scatter_sample(members, by=SEL),
        "sales_histogram": dist.sales_histogram(members, by=SEL),
        "subcategory_bubble": agg.subcategory_bubble(totals, by=SEL),
        "segment_order_value_funnel": agg.order_value_funnel(per_mode, by=SEL),
        "sales_treemap": agg.sales_treemap(totals, by=SEL),
        "segment_panel": segment_panel(lines, segment),
        "segment_year_sales": agg.segment_year_sales(in_segment, by=SEL),
        "segment_category_margin": agg.segment_category_margin(in_segment, by=SEL),
        "shipping_panel": shipping_panel(lines, shipping),
        "shipping_days_histogram": dist.shipping_days_histogram(
            selection_totals(shipping_days(lines), shipping, ["ship_mode", "shipping_days"]), each=SEL, lines="lines"
        ),
        "shipmode_category_margin": agg.shipmode_category_margin(
            selection_totals(lines, shipping, ["ship_mode"], ["sales", "profit"]), by=SEL
        ),
        "market_panel": agg.market_margin(in_market, by=SEL),
        "market_year_sales": agg.market_year_sales(in_market, by=SEL),
        "market_category_sunburst": agg.market_category_sunburst(in_market, by=SEL),
    }


def dashboard_refresh_per_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: write every dashboard table for every saved selection.

    The dashboard lines are written once and read back, so the many tables
    share one de-duplication and one pair of fences. Each table is written
    under its own name with selection_id as a column. The result lists how
    many rows each selection's view gets of each of its tables, 0 included.
    """
    out = new_output_dir(spark, "dashboard_refresh")
    inputs.dashboard_lines(spark, tables_dir).write.parquet(f"{out}/_lines")
    lines = spark.read.parquet(f"{out}/_lines")
    selections = materialize(inputs.selections(spark, tables_dir))
    tables = refresh_tables(lines, selections)
    counts = []
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
        written = spark.read.parquet(f"{out}/{name}")
        counts.append(written.groupBy("selection_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name)))
    log.info("dashboard tables written under %s", out)
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    in_panels = {name for names in PANEL_TABLES.values() for name in names}
    shown = F.array(*[F.lit(name) for name in tables if name not in in_panels])
    for panel, names in PANEL_TABLES.items():
        open_tables = F.when(F.col("panel") == PANELS[panel], F.array(*map(F.lit, names)))
        shown = F.concat(shown, F.coalesce(open_tables, F.array().cast("array<string>")))
    views = selections.select("selection_id", F.explode(shown).alias("table"))
    rows = F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    return views.join(found, ["selection_id", "table"], "left").select("selection_id", "table", rows).orderBy("selection_id", "table")


# Reference SQL (DuckDB dialect) stating what the per-selection jobs return.

SELECTIONS_SQL = """SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY created_at) AS k FROM dashboard_selections) t WHERE k = 1"""
SELECTION_MEMBERS_SQL = f"""SELECT s.selection_id, s.cur_year, s.prev_year, s.panel, d.*
FROM ({DASHBOARD_LINES_SQL}) d JOIN ({SELECTIONS_SQL}) s
  ON (s.years IS NULL OR list_contains(s.years, d.year))
 AND (s.markets IS NULL OR list_contains(s.markets, d.market))
 AND (s.categories IS NULL OR list_contains(s.categories, d.category))
 AND (s.sub_categories IS NULL OR list_contains(s.sub_categories, d.sub_category))
 AND (s.segments IS NULL OR list_contains(s.segments, d.segment))
 AND (s.sales_min IS NULL OR isnan(s.sales_min) OR d.sales >= s.sales_min)
 AND (s.sales_max IS NULL OR isnan(s.sales_max) OR d.sales <= s.sales_max)"""
_M = f"({SELECTION_MEMBERS_SQL}) m"
DASHBOARD_SELECTION_SIZES_SQL = f"""SELECT s.selection_id, CAST(count(m.row_id) AS BIGINT) AS lines,
  CAST(count(DISTINCT m.order_id) AS BIGINT) AS orders, CAST(coalesce(sum(m.sales), 0) AS DECIMAL(28,4)) AS sales,
  count(m.row_id) = 0 AS empty
FROM ({SELECTIONS_SQL}) s LEFT JOIN {_M} ON s.selection_id = m.selection_id GROUP BY s.selection_id"""
MONTHLY_SALES_PER_SELECTION_SQL = f"""SELECT selection_id, month, CAST(date_trunc('month', min(order_date)) AS DATE) AS month_start,
  CAST(sum(sales) AS DECIMAL(28,4)) AS sales FROM {_M} GROUP BY selection_id, month"""
SHIPPING_PANEL_PER_SELECTION_SQL = f"""SELECT selection_id, ship_mode, CAST(avg(shipping_cost) AS DOUBLE) AS avg_cost,
  CAST(sum(shipping_cost) AS DECIMAL(28,4)) AS total_cost, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM {_M} WHERE panel = 'Shipping Analysis' AND ship_mode IS NOT NULL GROUP BY selection_id, ship_mode"""
MARKET_PANEL_PER_SELECTION_SQL = f"""SELECT selection_id, market, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
  CAST(sum(profit) AS DECIMAL(28,4)) AS profit,
  CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) * 100 END AS margin
FROM {_M} WHERE panel = 'Market Breakdown' GROUP BY selection_id, market"""
SEGMENT_PANEL_PER_SELECTION_SQL = f"""SELECT selection_id, segment, CAST(sum(sales) AS DECIMAL(28,4)) AS sales,
  CAST(sum(profit) AS DECIMAL(28,4)) AS profit, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  CASE WHEN sum(sum(sales)) OVER (PARTITION BY selection_id) <> 0
       THEN CAST(sum(sales) AS DOUBLE) / CAST(sum(sum(sales)) OVER (PARTITION BY selection_id) AS DOUBLE) * 100 END AS share
FROM {_M} WHERE panel = 'Segment Analysis' GROUP BY selection_id, segment"""
CASCADING_OPTIONS_PER_SELECTION_SQL = f"""SELECT selection_id, sub_category,
  CAST(row_number() OVER (PARTITION BY selection_id ORDER BY sub_category COLLATE "C") AS INT) AS position
FROM (SELECT DISTINCT s.selection_id, u.sub_category FROM ({UNFILTERED_DASHBOARD_SQL}) u JOIN ({SELECTIONS_SQL}) s
      ON u.category IS NOT NULL AND u.sub_category IS NOT NULL
     AND (s.categories IS NULL OR list_contains(s.categories, u.category))) t"""
