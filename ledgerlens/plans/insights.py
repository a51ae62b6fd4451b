"""Jobs that look behind the dashboard's figures.

They cover baskets, customers, restated months, label spellings, swapped
dates, what drove growth, and the coming year's sales.

The SQL beside them (DuckDB dialect) states what each returns over the landed
tables; tests run both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import baskets, clean, customers, date_repair, forecast, growth, history, labels
from ledgerlens.plans import inputs
from ledgerlens.plans.cleaning import DASHBOARD_LINES_SQL, LATEST_DELIVERIES_SQL, SCRIPT_LINES_SQL, remapped_date_sql
from ledgerlens.schema import CLEAN_COLUMNS, CUR_YEAR
from ledgerlens.session import new_output_dir
from ledgerlens.sources.landing import read_order_lines


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products share orders, and how much more often than by chance, for cross-selling."""
    lines = inputs.script_lines(spark, tables_dir, extra=["product_id"])
    pairs = baskets.bought_together(lines, "order_id", "product_id")
    return pairs.toDF("product_a", "product_b", "orders", "orders_a", "orders_b", "lift")


def monthly_sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and repeated deliveries changed each month's sales, so that any past report can be reproduced."""
    return history.sales_restatements(read_order_lines(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers order again, month by month."""
    return customers.cohort_retention(inputs.script_lines(spark, tables_dir, extra=["customer_id"]))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that filters and groupings keep apart though they differ only in case or white space."""
    return labels.label_variants(inputs.script_lines(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer buys, to choose whom to win back or reward."""
    return customers.value_scores(inputs.script_lines(spark, tables_dir, extra=["customer_id"]))


def sales_growth_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drove each year's change in sales."""
    return growth.growth_contributions(inputs.dashboard_lines(spark, tables_dir))


def kpi_summary_per_year_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI cards of every year that has a preceding one, for trend views."""
    return growth.kpi_summary_per_year(inputs.dashboard_lines(spark, tables_dir))


def monthly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's monthly sales per market and category, and how well the last year would have been forecast."""
    return forecast.monthly_forecast(inputs.script_lines(spark, tables_dir), ["market", "category"], CUR_YEAR)


def repair_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job: write the cleaned table with swapped days and months put right; each line's dates before and after."""
    texts = {"order_text": F.col("order_date"), "ship_text": F.col("ship_date")}
    lines = clean.prepare(read_order_lines(spark, tables_dir).withColumns(texts), "script", extra=list(texts))
    path = new_output_dir(spark, "repaired_lines")
    repaired = date_repair.repair_dates(lines)
    repaired.select(*CLEAN_COLUMNS, "cleaned_order_date", "cleaned_ship_date", "settled").write.parquet(path)
    return spark.read.parquet(path).select(
        "row_id",
        "order_id",
        F.col("cleaned_order_date").alias("order_date"),
        F.col("cleaned_ship_date").alias("ship_date"),
        F.col("order_date").alias("new_order_date"),
        F.col("ship_date").alias("new_ship_date"),
        "settled",
    )


_WITH_DELIVERY_SQL = f"""SELECT s.*, d.product_id, d.customer_id, d.order_date AS order_text, d.ship_date AS ship_text FROM ({SCRIPT_LINES_SQL}) s
JOIN ({LATEST_DELIVERIES_SQL}) d USING (row_id)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH items AS (
  SELECT DISTINCT order_id, product_id FROM ({_WITH_DELIVERY_SQL}) WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders, ca.n AS orders_a, cb.n AS orders_b,
       orders * (SELECT count(DISTINCT order_id) FROM items)::DOUBLE / (ca.n * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.product_id = product_a JOIN counts cb ON cb.product_id = product_b"""

CUSTOMER_COHORT_RETENTION_SQL = f"""WITH lines AS (SELECT * FROM ({_WITH_DELIVERY_SQL}) WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, min(order_date) AS first_date FROM lines GROUP BY ALL),
cells AS (SELECT strftime(first_date, '%Y-%m') AS cohort, CAST(date_diff('month', first_date, order_date) AS INT) AS months_after,
    count(DISTINCT customer_id) AS customers, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
  FROM lines JOIN first USING (customer_id) GROUP BY ALL),
sizes AS (SELECT strftime(first_date, '%Y-%m') AS cohort, count(*) AS cohort_size FROM first GROUP BY ALL)
SELECT cohort, months_after, customers, cohort_size, customers / cohort_size * 100 AS retention, sales FROM cells JOIN sizes USING (cohort)"""

LABEL_VARIANTS_SQL = f"""WITH labels AS (
  SELECT column_name, label, count(*) AS lines, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
  FROM (UNPIVOT (SELECT sales, ship_mode, segment, market, region, country, category, sub_category FROM ({SCRIPT_LINES_SQL}))
        ON ship_mode, segment, market, region, country, category, sub_category INTO NAME column_name VALUE label)
  GROUP BY ALL),
keyed AS (SELECT *, trim(regexp_replace(lower(label), '[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g')) AS key FROM labels)
SELECT column_name, label, first(label) OVER (PARTITION BY column_name, key ORDER BY lines DESC, label) AS usual, lines, sales
FROM keyed QUALIFY count(*) OVER (PARTITION BY column_name, key) > 1"""

CUSTOMER_VALUE_SCORES_SQL = f"""WITH c AS (
  SELECT customer_id, max(order_date) AS last_order, count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(28,4)) AS sales
  FROM ({_WITH_DELIVERY_SQL}) WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, last_order, date_diff('day', last_order, max(last_order) OVER ()) AS days_since, orders, sales,
  1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS sales_score
FROM c"""

SALES_GROWTH_CONTRIBUTIONS_SQL = f"""WITH lines AS MATERIALIZED (SELECT * FROM ({DASHBOARD_LINES_SQL})),
totals AS (SELECT year, sum(sales) AS total FROM lines GROUP BY ALL),
labels AS (SELECT year, dimension, label, sum(sales) AS sales
  FROM (UNPIVOT (SELECT year, sales, market, region, category, sub_category, segment FROM lines)
        ON market, region, category, sub_category, segment INTO NAME dimension VALUE label) GROUP BY ALL),
pairs AS (SELECT c.year AS cur_year, p.total FROM totals c JOIN totals p ON p.year = c.year - 1),
sums AS (SELECT cur_year, dimension, label, total, coalesce(sum(sales) FILTER (year = cur_year), 0) AS cur,
    coalesce(sum(sales) FILTER (year = cur_year - 1), 0) AS prev
  FROM pairs JOIN labels ON year IN (cur_year, cur_year - 1) GROUP BY ALL)
SELECT cur_year, dimension, label, cur, prev, CASE WHEN prev = 0 THEN 0 ELSE (cur - prev)::DOUBLE / prev::DOUBLE * 100 END AS growth,
  CASE WHEN total = 0 THEN 0 ELSE (cur - prev)::DOUBLE / total::DOUBLE * 100 END AS contribution
FROM sums"""


def _readings_sql(text: str) -> str:
    """Every real date that a text can mean."""
    layouts = {
        "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}": ("%d-%m-%Y", "%m-%d-%Y"),
        "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}": ("%m/%d/%Y", "%d/%m/%Y"),
        "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}": ("%Y-%m-%d",),
        "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}": ("%Y/%m/%d",),
        "[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}": ("%d.%m.%Y",),
        "[0-9]{1,2} [A-Z][a-z]{2} [0-9]{4}": ("%d %b %Y",),
    }
    dates = [
        f"CASE WHEN regexp_full_match(trim({text}), '{shape}') THEN try_strptime(trim({text}), '{layout}')::DATE END"
        for shape, names in layouts.items()
        for layout in names
    ]
    return f"list_distinct([{', '.join(dates)}])"


REPAIR_ORDER_DATES_SQL = f"""WITH lines AS MATERIALIZED (
  SELECT row_id, order_id, order_date, ship_date, coalesce('order ' || order_id, 'line ' || row_id) AS key,
    {_readings_sql("order_text")} AS days, {_readings_sql("ship_text")} AS ships FROM ({_WITH_DELIVERY_SQL})),
sizes AS (SELECT key, count(*) AS lines FROM lines GROUP BY ALL),
gaps AS (SELECT key, day, list_min(list_filter(ships, lambda s: s >= day)) - day AS gap FROM (SELECT key, ships, unnest(days) AS day FROM lines)),
fitting AS (SELECT key, day, sum(gap) AS gap FROM gaps JOIN sizes USING (key) GROUP BY key, day, lines HAVING count(gap) = lines),
best AS (SELECT key, min(day) AS day FROM (SELECT * FROM fitting QUALIFY gap = min(gap) OVER (PARTITION BY key)) GROUP BY key HAVING count(*) = 1),
settled AS (SELECT lines.*, day, list_min(list_filter(ships, lambda s: s >= day)) AS shipped FROM lines LEFT JOIN best USING (key))
SELECT row_id, order_id, order_date, ship_date, coalesce({remapped_date_sql("day")}, order_date) AS new_order_date,
  coalesce({remapped_date_sql("shipped")}, ship_date) AS new_ship_date, day IS NOT NULL AS settled FROM settled"""
