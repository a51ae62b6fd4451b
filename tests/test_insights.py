"""Jobs behind the dashboard's figures against plain counting and their own laws, on small rows built here and on the tables."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import baskets, customers, date_repair, forecast, growth, history, kpi, labels
from ledgerlens.plans import inputs, insights, summaries
from ledgerlens.schema import ORDER_LINE_SCHEMA
from tests.conftest import tables


def test_bought_together_counts_every_pair(spark):
    rng = random.Random(1)
    lines = [(f"o{rng.randint(0, 60)}", f"é{rng.randint(0, 30)}") for _ in range(400)]
    lines += [("large", f"p{i:02}") for i in range(40)] + [("o1", None), (None, "p01"), ("alone", "p01")]
    orders: dict[str, set] = {}
    for order, product in lines:
        if order and product:
            orders.setdefault(order, set()).add(product)
    pairs = Counter(p for items in orders.values() for p in itertools.combinations(sorted(items, key=str.encode), 2))
    single = Counter(p for items in orders.values() for p in items)
    found = baskets.bought_together(spark.createDataFrame(lines, "o string, p string"), "o", "p", block_items=7).collect()
    assert {tuple(r[:5]) for r in found} == {(a, b, n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert len(found) == len(pairs) and all(r.lift == pytest.approx(r.baskets * len(orders) / (single[r.first] * single[r.second])) for r in found)


def test_a_large_basket_is_paired_by_many_tasks(spark):
    lines = spark.range(5000).select(F.lit("one").alias("o"), F.concat(F.lit("p"), "id").alias("p"))
    pairs = baskets.bought_together(lines, "o", "p")
    tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 5000 * 4999 // 2 and len(tasks) > 1


def test_restatements_reproduce_every_past_report(spark):
    raw = spark.read.parquet(f"{tables('odd')}/order_lines.parquet")
    found = history.sales_restatements(raw).collect()
    assert any(r.lines_change < 0 for r in found) and all(r.lines_change or r.sales_change for r in found)
    for load_month in ("2022-03", "2024-01", "9999-12"):
        known = {}
        for r in sorted(found, key=lambda r: r.load_month):
            if r.load_month <= load_month:
                lines, sales = known.get(r.month, (0, 0))
                known[r.month] = (lines + r.lines_change, sales + r.sales_change)
                assert known[r.month] == (r.lines, r.sales)
        loaded = raw.where(F.date_format("loaded_at", "yyyy-MM") <= load_month)
        report = inputs.prepare(loaded, "script").groupBy("month").agg(F.count("*"), F.sum("sales")).collect()
        assert {m: v for m, v in known.items() if v != (0, 0)} == {r[0]: (r[1], r[2]) for r in report}


def test_a_line_that_later_fails_cleaning_is_withdrawn(spark):
    def delivery(loaded, date, sales):
        row = dict.fromkeys(ORDER_LINE_SCHEMA.names)
        row |= {"row_id": 1, "order_date": date, "ship_date": date, "quantity": 1, "profit": 0.0, "shipping_cost": 0.0}
        return tuple((row | {"sales": sales, "loaded_at": datetime.datetime.fromisoformat(loaded)}).values())

    rows = [delivery("2022-01-05", "2022-01-01", 1.0), delivery("2022-01-06", "2022-01-01", 5.0), delivery("2022-03-01", "2022-02-01", 5.0)]
    rows += [delivery("2022-04-01", "junk", 5.0), delivery("2022-05-01", "junk", 5.0), delivery("2022-05-01", "junk", 5.0)]
    found = history.sales_restatements(spark.createDataFrame(rows, ORDER_LINE_SCHEMA)).collect()
    assert sorted(found) == [
        ("2022-01", "2022-01", 1, Decimal(5), 1, Decimal(5)),
        ("2022-03", "2022-01", 0, Decimal(0), -1, Decimal(-5)),
        ("2022-03", "2022-02", 1, Decimal(5), 1, Decimal(5)),
        ("2022-04", "2022-02", 0, Decimal(0), -1, Decimal(-5)),
    ]


def test_restatements_add_up_to_monthly_sales(spark, sf001):
    changes = insights.monthly_sales_restatements(spark, sf001).groupBy("month").agg(F.sum("sales_change").alias("sales"))
    expected = {r.month: r.sales for r in summaries.monthly_sales(spark, sf001).collect()}
    assert {r.month: r.sales for r in changes.collect() if r.sales} == expected


def test_cohorts(spark):
    rows = [("a", "2022-01-31", 1), ("a", "2022-02-01", 2), ("a", "2022-02-02", 3), ("b", "2022-01-01", 4), ("c", "2022-02-01", 5), (None, "2022-02-01", 6), ("b", "2023-01-01", 7)]
    lines = spark.createDataFrame(rows, "customer_id string, d string, s int")
    lines = lines.select("customer_id", F.to_date("d").alias("order_date"), F.col("s").cast("decimal(18,4)").alias("sales"), F.substring("d", 1, 7).alias("month"))
    found = [tuple(r) for r in customers.cohort_retention(lines).collect()]
    assert sorted(found) == [("2022-01", 0, 2, 2, 100.0, 5), ("2022-01", 1, 1, 2, 50.0, 5), ("2022-01", 12, 1, 2, 50.0, 7), ("2022-02", 0, 1, 1, 100.0, 5)]


def test_label_spellings(spark):
    spellings = ["Home Office"] * 3 + ["home\u00a0 office"] * 3 + ["\u2003HOME OFFICE\u3000", "Hôme Office", "Corporate", None, "", " "]
    lines = spark.createDataFrame([(s, 1) for s in spellings], "segment string, s int").select("segment", F.col("s").cast("decimal(18,4)").alias("sales"))
    found = [tuple(r) for r in labels.label_variants(lines, ["segment"]).collect()]
    alike = {"Home Office": 3, "home\u00a0 office": 3, "\u2003HOME OFFICE\u3000": 1}
    expected = [("segment", s, "Home Office", n, n) for s, n in alike.items()] + [("segment", "", "", 1, 1), ("segment", " ", "", 1, 1)]
    assert sorted(found) == sorted(expected)


def test_value_scores_count_the_customers_that_do_worse(spark):
    rng = random.Random(3)
    orders = dict(zip("abcde", [1, 1, 1, 2, 9]))
    small = [(c, f"{c}{i}", 1, 0) for c, n in orders.items() for i in range(n)]
    many = [(f"c{rng.randint(0, 72)}", f"o{rng.randint(0, 40)}", rng.randint(-5, 9), rng.randint(0, 20)) for _ in range(300)]
    for rows in (small, many, small[:1], []):
        lines = spark.createDataFrame([*rows, (None, "x", 99, 99)], "customer_id string, order_id string, s int, day int")
        lines = lines.select("customer_id", "order_id", F.col("s").cast("decimal(18,4)").alias("sales"), F.date_add(F.lit("2024-01-01").cast("date"), F.col("day")).alias("order_date"))
        found = customers.value_scores(lines).collect()
        assert {r.customer_id for r in found} == {r[0] for r in rows}
        for name, value in {"recency_score": "last_order", "frequency_score": "orders", "sales_score": "sales"}.items():
            for r in found:
                worse = sum(other[value] < r[value] for other in found)
                assert r[name] == 1 + 5 * worse // len(found), (name, r)
        if rows is small:
            assert [r.frequency_score for r in sorted(found)] == [1, 1, 1, 4, 5]


def _order_lines(spark, rows):
    """Cleaned lines from (order_id, order text, ship text), dated by the first reading as cleaning does."""
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, order_id string, order_text string, ship_text string")
    return lines.withColumns({"order_date": F.lit("1999-01-01").cast("date"), "ship_date": F.lit("1999-01-02").cast("date")})


def test_swapped_dates_are_settled_by_the_whole_order(spark):
    rows = [
        ("a", "03/04/2012", "2012-04-05"),  # 4 March or 3 April: the ship date is nearer to April
        ("b", "05-06-2012", "2012-05-01"),  # both dates, 5 June and 6 May, lie after the ship date
        ("c", "03/04/2012", "2012-05-01"),
        ("c", "2012-03-04", "2012-05-01"),  # this line leaves March only
        ("d", "2012-03-04", "2012-05-01"),
        ("d", "2012-03-05", "2012-05-01"),  # no date in common
        (None, "01/02/2012", "01/02/2012"),  # equally good: both dates ship on the same day
        (None, "29-02-2012", "2012-03-01"),  # lines without an order id are orders of their own
    ]
    found = {r.row_id: r for r in date_repair.repair_dates(_order_lines(spark, rows)).collect()}
    assert {i: (str(r.order_date), str(r.ship_date)) for i, r in found.items() if r.settled} == {
        0: ("2022-04-03", "2022-04-05"),
        2: ("2022-03-04", "2022-05-01"),
        3: ("2022-03-04", "2022-05-01"),
        7: ("2022-02-28", "2022-03-01"),
    }
    assert all((str(r.order_date), str(r.ship_date), r.year) == ("1999-01-01", "1999-01-02", 1999) for r in found.values() if not r.settled)
    assert len(found) == len(rows) and found[0].month == "2022-04"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_years_sales_and_know_only_the_past(spark, scale):
    lines = inputs.script_lines(spark, tables(scale), stored=["market", "category", "order_date", "year", "month", "sales"])
    known = lines.where("market is not null and category is not null and year < 2025").groupBy("market", "category", "month")
    sales = {tuple(r)[:3]: r[3] for r in known.agg(F.sum("sales")).collect()}
    found = forecast.monthly_forecast(lines, ["market", "category"], 2024).collect()
    assert len(found) == len({(r.market, r.category, r.month) for r in found}) == 24 * len({k[:2] for k in sales})
    off = naive = 0.0
    for r in found:
        assert 0 <= r.forecast < float("inf")
        if r.month < "2025":
            assert r.actual == sales.get((r.market, r.category, r.month), 0)
            off += abs(r.forecast - float(r.actual))
            naive += abs(float(sales.get((r.market, r.category, "2023" + r.month[4:]), 0)) - float(r.actual))
        else:
            assert r.actual is None
    assert off <= naive
    changed = lines.withColumn("sales", F.when(F.col("year") == 2024, F.col("sales") * 7 + 1).otherwise(F.col("sales")).cast("decimal(18,4)"))
    again = forecast.monthly_forecast(changed, ["market", "category"], 2024).where("month < '2025'").collect()
    assert {tuple(r)[:3]: r.forecast for r in again} == {tuple(r)[:3]: r.forecast for r in found if r.month < "2025"}


def test_kpi_cards_of_every_year_equal_the_single_ones(spark):
    rng = random.Random(5)
    years = [2019, 2021, 2022, 2023, 2023, 2024]
    rows = [(rng.choice(years), rng.choice(["Chairs", "Desks", None]), rng.choice("FT"), rng.choice(["East", "West", None]), rng.randint(1, 9), rng.randint(-9, 9)) for _ in range(60)]
    lines = spark.createDataFrame(rows, "year int, sub_category string, category string, region string, s int, p int")
    lines = lines.select("*", F.col("s").cast("decimal(18,4)").alias("sales"), F.col("p").cast("decimal(18,4)").alias("profit"))
    found = {r.cur_year: tuple(r) for r in growth.kpi_summary_per_year(lines).collect()}
    assert found == {y: (y, y - 1, *kpi.kpi_summary(lines, y, y - 1).first()) for y in (2022, 2023, 2024)}
    assert growth.kpi_summary_per_year(lines.where("year in (2019, 2021)")).collect() == []


def test_contributions_add_up_to_total_growth(spark, sf001):
    cards = {r.cur_year: r.sales_growth for r in insights.kpi_summary_per_year_pair(spark, sf001).collect()}
    parts = insights.sales_growth_contributions(spark, sf001).where("dimension != 'region'")
    sums = parts.groupBy("cur_year", "dimension").agg(F.sum("contribution").alias("total")).collect()
    assert len(sums) == 4 * len(cards) > 0 and all(r.total == pytest.approx(cards[r.cur_year]) for r in sums)
