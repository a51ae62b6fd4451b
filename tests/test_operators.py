"""Hand-worked cases for the operators, each small enough to check by reading."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_date_text, remap_year
from ledgerlens.functions import quantiles as quantile_functions
from ledgerlens.functions.quantiles import quantiles
from ledgerlens.operators import aggregate as agg
from ledgerlens.operators import clean, distribution as dist, kpi
from ledgerlens.schema import DATE_FORMATS, ORDER_LINE_SCHEMA


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


DATE_CASES = [
    ("03-04-2012", d("2012-04-03"), d("2022-04-03")),
    ("03/04/2012", d("2012-03-04"), d("2022-03-04")),
    ("3/4/2012", d("2012-03-04"), d("2022-03-04")),
    ("2012-04-03", d("2012-04-03"), d("2022-04-03")),
    ("25/12/2013", d("2013-12-25"), d("2023-12-25")),
    ("12-25-2013", d("2013-12-25"), d("2023-12-25")),
    ("3 Apr 2012", d("2012-04-03"), d("2022-04-03")),
    ("12.03.2012", d("2012-03-12"), d("2022-03-12")),
    ("2012/03/04", d("2012-03-04"), d("2022-03-04")),
    ("  29-02-2012 ", d("2012-02-29"), d("2022-02-28")),
    ("28-02-2014", d("2014-02-28"), d("2024-02-28")),
    ("03-01-2015", d("2015-01-03"), d("2015-01-03")),
    ("29-02-2013", None, None),
    ("31/31/2012", None, None),
    ("03-04-12", None, None),
    ("junk", None, None),
    ("", None, None),
    (None, None, None),
]


def test_date_parsing_and_remap(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATE_CASES], "value string")
    out = df.select(parse_date_text("value").alias("p")).select("p", remap_year("p").alias("r")).collect()
    assert [(r.p, r.r) for r in out] == [(p, r) for _, p, r in DATE_CASES]


def test_linear_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = quantiles(df, "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (row.q1, row.q2, row.q3) == (1.75, 2.5, 4.75)


def test_iqr_filter_is_sequential(spark):
    rows = [(10, 1), (11, 2), (12, 3), (13, 4), (14, 8), (1000, 100)]
    df = spark.createDataFrame([(i, float(s), float(p)) for i, (s, p) in enumerate(rows)], "row_id int, sales double, profit double")
    kept = sorted(r.row_id for r in clean.iqr_filter(df, ("sales", "profit")).collect())
    assert kept == [0, 1, 2, 3]


def test_shipping_days_clips_negative_gap(spark):
    df = spark.createDataFrame([(d("2024-12-30"), d("2015-01-03")), (d("2024-01-01"), d("2024-01-05"))], "order_date date, ship_date date")
    assert [r.shipping_days for r in clean.shipping_days(df).collect()] == [0, 4]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 5, 10)], "sales double")
    out = dist.sales_histogram(df, "sales", bins=5, trim=False).collect()
    assert [r["count"] for r in out] == [2, 1, 1, 0, 1]
    assert out[0].bin_lo == 0.0 and out[-1].bin_hi == 10.0


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "sales double")
    out = dist.sales_histogram(df, "sales", bins=60, trim=False).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r["count"]) for r in out] == [(1, 3.0, 3.0, 2)]


def test_kde_density_untrimmed(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "sales double")
    out = dist.kde_curves(df, cols=("sales",), points=3, trim=False).collect()
    at_one = [r.density for r in out if r.x == 1.0][0]
    assert math.isclose(at_one, 0.886538, rel_tol=1e-6)


def test_kde_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(3, 1, 400).round(2), [0.0, 0.0, 5000.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "sales double")
    out = sorted(dist.kde_curves(df, cols=("sales",), points=50).collect(), key=lambda r: r.i)
    p1, p99 = np.quantile(values, [0.01, 0.99])
    kept = values[(values >= p1) & (values <= p99)]
    h = 0.15 * kept.std(ddof=1)
    for r in out:
        x = p1 + r.i * (p99 - p1) / 49
        expected = np.exp(-0.5 * ((x - kept) / h) ** 2).sum() / (len(kept) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.x, x, rel_tol=1e-12)
        assert math.isclose(r.density, expected, rel_tol=1e-9, abs_tol=1e-300)


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([("A", i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 100])], "category string, row_id int, profit double")
    s = dist.box_stats(df).first()
    assert (s.q1, s.median, s.q3, s.lower_whisker, s.upper_whisker, s.n) == (2.5, 4.5, 6.5, 1.0, 7.0, 8)
    assert [(r.row_id, r.profit) for r in dist.box_outliers(df).collect()] == [(7, 100.0)]


def test_funnel_is_unweighted_mean(spark):
    rows = [("S", "X", "a", 100), ("S", "X", "a", 100), ("S", "X", "b", 100), ("S", "Y", "c", 50)]
    df = spark.createDataFrame(rows, "segment string, ship_mode string, order_id string, sales int").withColumn(
        "sales", F.col("sales").cast("decimal(18,4)")
    )
    modes = {r.ship_mode: r.avg_order_value for r in agg.order_value_by_segment_mode(df).collect()}
    assert modes == {"X": 150.0, "Y": 50.0}
    funnel = agg.segment_order_value_funnel(df).first()
    assert (funnel.value, funnel.pct_of_first) == (100.0, 100.0)


def test_hierarchy_colour_is_sales_weighted(spark):
    df = spark.createDataFrame([("M", "C", "a", 10), ("M", "C", "b", 30)], "market string, category string, sub_category string, sales int").withColumn(
        "sales", F.col("sales").cast("decimal(18,4)")
    )
    nodes = {(r.level, r.sub_category): (r.sales, r.color_value) for r in agg.hierarchy(df, ["market", "category", "sub_category"]).collect()}
    assert nodes[(2, None)] == (Decimal("40.0000"), 25.0)
    assert nodes[(1, None)] == (Decimal("40.0000"), 25.0)
    assert nodes[(3, "a")] == (Decimal("10.0000"), 10.0)


KPI_ROWS = [
    (2022, "Phones", "Tech", "East", 500, 50),
    (2023, "Phones", "Tech", "East", 100, 10),
    (2023, "Chairs", "Furniture", "West", 100, 30),
    (2024, "Chairs", "Furniture", "West", 150, 15),
    (2024, "Paper", "Office", "East", 150, 30),
]


def kpi_frame(spark, without=None):
    rows = [r for r in KPI_ROWS if r[0] != without]
    df = spark.createDataFrame(rows, "year int, sub_category string, category string, region string, sales int, profit int")
    return df.withColumns({"sales": F.col("sales").cast("decimal(18,4)"), "profit": F.col("profit").cast("decimal(18,4)")})


@pytest.mark.parametrize(
    "without,expected",
    [
        (None, (50.0, "Phones", 600, 0.0, "Furniture", 150, 50.0, 15.0, -5.0, "East", 75.0, 50.0)),
        (2024, (-100.0, "Phones", 600, 0.0, "N/A", 0, 0.0, 0.0, -20.0, "East", 85.71, 0.0)),
        (2023, (0.0, "Phones", 500, 0.0, "Furniture", 150, 0.0, 15.0, 15.0, "East", 81.25, 0.0)),
    ],
)
def test_kpi_cards(spark, without, expected):
    r = kpi.kpi_summary(kpi_frame(spark, without), 2024, 2023).first()
    got = (
        r.sales_growth, r.top_subcategory, r.top_subcategory_sales, r.top_subcategory_growth, r.best_category,
        r.best_category_sales, r.best_category_growth, r.cur_margin, r.margin_change, r.top_region,
        round(r.top_region_share, 2), r.top_region_growth,
    )
    assert got == expected


def test_kpi_cards_on_empty_input(spark):
    r = kpi.kpi_summary(kpi_frame(spark).where("false"), 2024, 2023).collect()
    assert len(r) == 1
    assert (r[0].cur_sales, r[0].top_subcategory, r[0].best_category, r[0].top_region, r[0].sales_growth) == (0, None, "N/A", None, 0.0)


def test_scatter_sample_is_exact_and_repeatable(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id").withColumns(
        {"sales": F.col("row_id") * 1.0, "profit": F.lit(1.0), "category": F.lit("c"), "sub_category": F.lit("s")}
    )
    a = {r.row_id for r in dist.scatter_sample(df, 2000, 42).collect()}
    b = {r.row_id for r in dist.scatter_sample(df.repartition(7), 2000, 42).collect()}
    c = {r.row_id for r in dist.scatter_sample(df, 2000, 7).collect()}
    assert len(a) == 2000 and a == b and a != c
    assert dist.scatter_sample(df.limit(10), 2000, 42).count() == 10


def test_number_rows_is_a_dense_total_order(spark):
    df = spark.range(3000).select((F.col("id") % 97).alias("order_date"), F.col("id").alias("row_id"))
    rows = agg.number_rows(df.repartition(5), ["order_date", "row_id"]).collect()
    ordered = sorted(rows, key=lambda r: (r.order_date, r.row_id))
    assert [r.position for r in ordered] == list(range(1, 3001))


@pytest.mark.parametrize("method", ["linear", "midpoint"])
def test_quantiles_match_numpy_on_odd_rows(spark, method):
    import numpy as np

    from ledgerlens.sources.landing import read_order_lines
    from tests.conftest import tables

    raw = read_order_lines(spark, tables("odd")).select("category", "profit")
    probs = {"p01": 0.01, "q1": 0.25, "q2": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r.category: r for r in quantiles(raw, "profit", probs, by=["category"], method=method).collect()}
    pdf = raw.toPandas()
    pdf = pdf[pdf.profit.notna()]
    for cat, rows in pdf.groupby("category", dropna=False):
        values = np.sort(rows.profit.to_numpy())
        n = len(values)
        key = None if cat is None or (isinstance(cat, float) and math.isnan(cat)) else cat
        for name, p in probs.items():
            pos = (n - 1) * p if method == "linear" else min(max(n * p - 0.5, 0), n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            expected = values[lo] + (pos - lo) * (values[hi] - values[lo])
            assert got[key].n == n
            assert math.isclose(got[key][name], expected, rel_tol=1e-12, abs_tol=1e-9)


def test_quantile_of_equal_values_is_that_value(spark):
    df = spark.createDataFrame([(1.18,)] * 92, "v double")
    row = quantiles(df, "v", {"p1": 0.01, "p99": 0.99}).first()
    assert (row.n, row.p1, row.p99) == (92, 1.18, 1.18)


def test_quantiles_without_groups(spark):
    df = spark.range(5000).selectExpr("cast(id as double) v")
    result = quantiles(df, "v", {"q": 0.3})
    assert result.first().q == pytest.approx(0.3 * 4999)
    empty = quantiles(df.where("v < 0"), "v", {"q": 0.3}).first()
    assert (empty.n, empty.q) == (0, None)


def test_quantiles_of_a_large_group_and_ties(spark):
    """A group with most rows, a group of ties and a NULL group, at an accuracy that leaves much outside the brackets."""
    group = F.when(F.col("id") % 10 < 8, "large").when(F.col("id") % 10 == 8, "ties")
    value = F.when(group == "ties", 1.18).otherwise(F.pmod(F.xxhash64("id"), F.lit(5000)) / 7)
    df = spark.range(40_000).select(group.alias("g"), value.alias("v"))
    probs = {"p1": 0.01, "q2": 0.5, "p99": 0.99}
    got = {r.g: r for r in quantiles(df, "v", probs, by=["g"], accuracy=1000).collect()}
    expected = df.groupBy("g").agg(*[F.percentile("v", p).alias(name) for name, p in probs.items()]).collect()
    for row in expected:
        assert [got[row.g][name] for name in probs] == pytest.approx([row[name] for name in probs], rel=1e-12)
    assert (got["ties"].p1, got["ties"].p99) == (1.18, 1.18)


def test_remapped_date_is_worked_out_at_most_twice(spark):
    """A date may stand for a costly parse of its text, which Spark repeats wherever the date is named."""
    assert str(remap_year("order_date")).count("order_date") == 2


def test_density_sums_read_bins_not_values(spark, monkeypatch):
    """With the kernel sums replaced by the number of rows they get, the curve tells that number."""

    def count_rows(keys, points):
        def run(batches):
            for pdf in batches:
                yield pdf.groupby(keys).size().reset_index(name="_k").assign(i=0)[[*keys, "i", "_k"]].astype({"i": "int32", "_k": "float64"})

        return run

    monkeypatch.setattr(dist, "_kernel_sums", count_rows)
    df = spark.range(20_000).selectExpr("cast(id as double) sales")
    first = dist.kde_curves(df, cols=("sales",), trim=False).first()
    h = 0.15 * math.sqrt(20_000 * 20_001 / 12)
    assert 1 < first.density * 20_000 * h * math.sqrt(2 * math.pi) < 500


def test_quantiles_of_values_that_share_a_bin(spark, monkeypatch):
    """Values close together far from 0 fall into one bin, which is cut until few are left to rank."""
    monkeypatch.setattr(quantile_functions, "RANKED_VALUES", 10)
    df = spark.range(3000).selectExpr("id % 2 g", "1e9 + pmod(xxhash64(id), 100000) / 8 v")
    probs = {"p1": 0.01, "q2": 0.5, "p99": 0.99}
    got = {r.g: r for r in quantiles(df, "v", probs, by=["g"], accuracy=1000).collect()}
    for row in df.groupBy("g").agg(*[F.percentile("v", p).alias(name) for name, p in probs.items()]).collect():
        assert [got[row.g][name] for name in probs] == pytest.approx([row[name] for name in probs], rel=1e-15)


def test_shipping_days_histogram_of_counted_lines(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("A", 4), ("B", 2)], "ship_mode string, shipping_days int")
    counted = df.groupBy("ship_mode", "shipping_days").agg(F.count("*").alias("lines"))
    assert dist.shipping_days_histogram(counted, 2, lines="lines").collect() == dist.shipping_days_histogram(df, 2).collect()


def test_cleaned_deliveries_parse_each_date_text_once(spark):
    lines = clean.cleaned_deliveries(spark.createDataFrame([], ORDER_LINE_SCHEMA))
    plan = lines.select("ok", "month", "order_date", "ship_date")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2 * len(DATE_FORMATS)


def test_measures_are_stacked_from_one_reading_of_the_rows(spark):
    rows = spark.createDataFrame(
        [(1, "EU", Decimal("1.5000"), 2.0), (1, "EU", Decimal("1.5000"), 2.0), (2, None, None, float("nan")), (None, "US", Decimal("-3.0000"), None)],
        "row_id long, market string, sales decimal(18,4), profit double",
    )
    long = dist.unpivot_measures(rows, ["sales", "profit"], ["market"], ["row_id"])
    found = sorted(map(tuple, long.collect()), key=str)
    assert found == [("EU", 1, "profit", 2.0)] * 2 + [("EU", 1, "sales", 1.5)] * 2 + [("US", None, "sales", -3.0)]
    assert long.columns == ["market", "row_id", "measure", "v"]
    assert "Union" not in long._jdf.queryExecution().optimizedPlan().toString()
