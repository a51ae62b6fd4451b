"""Per-selection jobs against the single-selection operators applied to each selection on its own."""

from __future__ import annotations

import math

import pytest

from ledgerlens.operators import aggregate as agg
from ledgerlens.operators import distribution as dist
from ledgerlens.operators import filters, kpi
from ledgerlens.operators.clean import materialize, shipping_days
from ledgerlens.plans import inputs, selections
from tests.compare import assert_same_rows

SAMPLE = 12


@pytest.fixture(scope="module")
def chosen(spark, sf001):
    sels = inputs.selections(spark, sf001).orderBy("selection_id").collect()
    step = max(1, len(sels) // SAMPLE)
    return sels[::step]


def one_selection(lines, s):
    rng = (None if s.sales_min is None or math.isnan(s.sales_min) else s.sales_min, None if s.sales_max is None or math.isnan(s.sales_max) else s.sales_max)
    return filters.apply_filters(lines, s.years, s.markets, s.categories, s.sub_categories, s.segments, rng)


def test_kpis_per_selection(spark, sf001, chosen):
    lines = inputs.dashboard_lines(spark, sf001)
    got = {r.selection_id: tuple(r)[1:] for r in selections.dashboard_kpis_per_selection(spark, sf001).collect()}
    for s in chosen:
        expected = tuple(kpi.kpi_summary(one_selection(lines, s), s.cur_year, s.prev_year).first())
        assert_same_rows([got[s.selection_id]], [expected])


def test_box_stats_per_selection(spark, sf001, chosen):
    lines = inputs.dashboard_lines(spark, sf001)
    got = selections.box_stats_per_selection(spark, sf001).collect()
    for s in chosen:
        expected = [tuple(r) for r in dist.box_stats(one_selection(lines, s)).collect()]
        mine = [tuple(r)[1:] for r in got if r.selection_id == s.selection_id]
        assert_same_rows(mine, expected)


def test_kde_per_selection(spark, sf001, chosen):
    lines = inputs.dashboard_lines(spark, sf001)
    got = selections.kde_curves_per_selection(spark, sf001).collect()
    for s in chosen[:4]:
        expected = [tuple(r) for r in dist.kde_curves(one_selection(lines, s)).collect()]
        mine = [tuple(r)[1:] for r in got if r.selection_id == s.selection_id]
        assert_same_rows(mine, expected, rel=1e-9)


def test_refresh_has_every_table_of_a_view(spark, sf0001):
    lines = materialize(inputs.dashboard_lines(spark, sf0001))
    sels = inputs.selections(spark, sf0001)
    used = {r.selection_id for r in filters.selection_members(lines, sels).select("selection_id").distinct().collect()}
    single = {
        None: {
            "box_outliers": dist.box_outliers,
            "order_value_by_segment_mode": agg.order_value_by_segment_mode,
            "monthly_sales": agg.monthly_sales,
            "country_sales": agg.country_sales,
            "scatter_sample": dist.scatter_sample,
            "sales_histogram": dist.sales_histogram,
            "subcategory_bubble": agg.subcategory_bubble,
            "segment_order_value_funnel": agg.segment_order_value_funnel,
            "sales_treemap": agg.sales_treemap,
        },
        "Segment Analysis": {
            "segment_panel": agg.segment_summary,
            "segment_year_sales": agg.segment_year_sales,
            "segment_category_margin": agg.segment_category_margin,
        },
        "Shipping Analysis": {
            "shipping_days_histogram": lambda df: dist.shipping_days_histogram(shipping_days(df)),
            "shipping_panel": agg.shipping_cost_by_mode,
            "shipmode_category_margin": agg.shipmode_category_margin,
        },
        "Market Breakdown": {"market_year_sales": agg.market_year_sales, "market_category_sunburst": agg.market_category_sunburst},
    }
    tables = selections.refresh_tables(lines, sels)
    for panel, operators in single.items():
        s = next(s for s in sels.orderBy("selection_id").collect() if s.selection_id in used and panel in (None, s.panel))
        for name, operator in operators.items():
            mine = [tuple(r)[1:] for r in tables[name].where(tables[name].selection_id == s.selection_id).collect()]
            assert mine
            assert_same_rows(mine, [tuple(r) for r in operator(one_selection(lines, s)).collect()])


def test_refresh_counts_empty_tables_as_0(spark, sf0001):
    counts = selections.dashboard_refresh_per_selection(spark, sf0001).collect()
    shared = len({r.table for r in counts}) - sum(map(len, selections.PANEL_TABLES.values()))
    for s in selections.selection_sizes(materialize(inputs.dashboard_lines(spark, sf0001)), inputs.selections(spark, sf0001)).collect():
        rows = {r.table: r.rows for r in counts if r.selection_id == s.selection_id}
        assert len(rows) in (shared, shared + 3)
        assert rows["kpi_cards"] == 1
        assert s.empty == (rows["monthly_sales"] == 0)
