"""Each job against its reference SQL, run by DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from ledgerlens.plans import cleaning, dashboard, insights, publishing, selections, summaries
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables

CASES = {
    "products_bought_together": (insights.products_bought_together, insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_cohort_retention": (insights.customer_cohort_retention, insights.CUSTOMER_COHORT_RETENTION_SQL),
    "publish_dashboard_table": (publishing.publish_dashboard_table, publishing.PUBLISH_DASHBOARD_TABLE_SQL),
    "label_variants": (insights.label_variants, insights.LABEL_VARIANTS_SQL),
    "customer_value_scores": (insights.customer_value_scores, insights.CUSTOMER_VALUE_SCORES_SQL),
    "sales_growth_contributions": (insights.sales_growth_contributions, insights.SALES_GROWTH_CONTRIBUTIONS_SQL),
    "repair_order_dates": (insights.repair_order_dates, insights.REPAIR_ORDER_DATES_SQL),
    "sales_by_year": (summaries.sales_by_year, summaries.SALES_BY_YEAR_SQL),
    "monthly_sales": (summaries.monthly_sales, summaries.MONTHLY_SALES_SQL),
    "category_totals": (summaries.category_totals, summaries.CATEGORY_TOTALS_SQL),
    "subcategory_totals": (summaries.subcategory_totals, summaries.SUBCATEGORY_TOTALS_SQL),
    "subcategory_bubble": (summaries.subcategory_bubble, summaries.SUBCATEGORY_BUBBLE_SQL),
    "country_sales": (summaries.country_sales, summaries.COUNTRY_SALES_SQL),
    "category_year_pivot": (summaries.category_year_pivot, summaries.CATEGORY_YEAR_PIVOT_SQL),
    "top_subcategories": (summaries.top_subcategories, summaries.TOP_SUBCATEGORIES_SQL),
    "sort_by_order_date": (summaries.sort_by_order_date, summaries.SORT_BY_ORDER_DATE_SQL),
    "script_summary_report": (summaries.script_summary_report, summaries.SCRIPT_SUMMARY_REPORT_SQL),
    "category_subcategory_sales": (summaries.category_subcategory_sales, summaries.CATEGORY_SUBCATEGORY_SALES_SQL),
    "order_value_by_segment_mode": (summaries.order_value_by_segment_mode, summaries.ORDER_VALUE_BY_SEGMENT_MODE_SQL),
    "segment_order_value_funnel": (summaries.segment_order_value_funnel, summaries.SEGMENT_ORDER_VALUE_FUNNEL_SQL),
    "sales_treemap": (summaries.sales_treemap, summaries.SALES_TREEMAP_SQL),
    "market_category_sunburst": (summaries.market_category_sunburst, summaries.MARKET_CATEGORY_SUNBURST_SQL),
    "segment_summary": (summaries.segment_summary, summaries.SEGMENT_SUMMARY_SQL),
    "segment_year_sales": (summaries.segment_year_sales, summaries.SEGMENT_YEAR_SALES_SQL),
    "segment_category_margin": (summaries.segment_category_margin, summaries.SEGMENT_CATEGORY_MARGIN_SQL),
    "shipping_cost_by_mode": (summaries.shipping_cost_by_mode, summaries.SHIPPING_COST_BY_MODE_SQL),
    "shipmode_category_margin": (summaries.shipmode_category_margin, summaries.SHIPMODE_CATEGORY_MARGIN_SQL),
    "market_margin": (summaries.market_margin, summaries.MARKET_MARGIN_SQL),
    "market_year_sales": (summaries.market_year_sales, summaries.MARKET_YEAR_SALES_SQL),
    "top_by": (summaries.top_by, summaries.TOP_BY_SQL),
    "kpi_summary": (summaries.kpi_summary, summaries.KPI_SUMMARY_SQL),
    "kpi_sales_growth": (summaries.kpi_sales_growth, summaries.KPI_SALES_GROWTH_SQL),
    "prepare_script_lines": (cleaning.prepare_script_lines, cleaning.SCRIPT_LINES_SQL),
    "prepare_notebook_lines": (cleaning.prepare_notebook_lines, cleaning.NOTEBOOK_LINES_SQL),
    "prepare_dashboard_lines": (cleaning.prepare_dashboard_lines, cleaning.DASHBOARD_LINES_SQL),
    "dedupe_order_lines": (cleaning.dedupe_order_lines, cleaning.DEDUPE_ORDER_LINES_SQL),
    "parse_mixed_dates": (cleaning.parse_mixed_dates, cleaning.PARSE_MIXED_DATES_SQL),
    "drop_null_measures": (cleaning.drop_null_measures, cleaning.DROP_NULL_MEASURES_SQL),
    "drop_unparsed_dates": (cleaning.drop_unparsed_dates, cleaning.DROP_UNPARSED_DATES_SQL),
    "remap_years": (cleaning.remap_years, cleaning.REMAP_YEARS_SQL),
    "calendar_columns": (cleaning.calendar_columns, cleaning.CALENDAR_COLUMNS_SQL),
    "shipping_days": (cleaning.shipping_days, cleaning.SHIPPING_DAYS_SQL),
    "iqr_filter": (cleaning.iqr_filter, cleaning.IQR_FILTER_SQL),
    "cleaning_audit": (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "batch_load_audit": (cleaning.batch_load_audit, cleaning.BATCH_LOAD_AUDIT_SQL),
    "date_range": (cleaning.date_range, cleaning.DATE_RANGE_SQL),
    "materialize_lines_by_year": (cleaning.materialize_lines_by_year, cleaning.MATERIALIZE_LINES_BY_YEAR_SQL),
    "preset_reconciliation": (cleaning.preset_reconciliation, cleaning.PRESET_RECONCILIATION_SQL),
    "filter_options": (dashboard.filter_options, dashboard.FILTER_OPTIONS_SQL),
    "cascading_options": (dashboard.cascading_options, dashboard.CASCADING_OPTIONS_SQL),
    "measure_bounds": (dashboard.measure_bounds, dashboard.MEASURE_BOUNDS_SQL),
    "apply_filters": (dashboard.apply_filters, dashboard.APPLY_FILTERS_SQL),
    "selection_status": (dashboard.selection_status, dashboard.SELECTION_STATUS_SQL),
    "percentile_bounds": (dashboard.percentile_bounds, dashboard.PERCENTILE_BOUNDS_SQL),
    "percentile_trim": (dashboard.percentile_trim, dashboard.PERCENTILE_TRIM_SQL),
    "sales_histogram": (dashboard.sales_histogram, dashboard.SALES_HISTOGRAM_SQL),
    "shipping_days_histogram": (dashboard.shipping_days_histogram, dashboard.SHIPPING_DAYS_HISTOGRAM_SQL),
    "box_stats": (dashboard.box_stats, dashboard.BOX_STATS_SQL),
    "box_outliers": (dashboard.box_outliers, dashboard.BOX_OUTLIERS_SQL),
    "profile_nulls": (dashboard.profile_nulls, dashboard.PROFILE_NULLS_SQL),
    "profile_describe": (dashboard.profile_describe, dashboard.PROFILE_DESCRIBE_SQL),
    "preview_rows": (dashboard.preview_rows, dashboard.PREVIEW_ROWS_SQL),
    "dashboard_selection_sizes": (selections.dashboard_selection_sizes, selections.DASHBOARD_SELECTION_SIZES_SQL),
    "monthly_sales_per_selection": (selections.monthly_sales_per_selection, selections.MONTHLY_SALES_PER_SELECTION_SQL),
    "shipping_panel_per_selection": (selections.shipping_panel_per_selection, selections.SHIPPING_PANEL_PER_SELECTION_SQL),
    "market_panel_per_selection": (selections.market_panel_per_selection, selections.MARKET_PANEL_PER_SELECTION_SQL),
    "segment_panel_per_selection": (selections.segment_panel_per_selection, selections.SEGMENT_PANEL_PER_SELECTION_SQL),
    "cascading_options_per_selection": (
        selections.cascading_options_per_selection,
        selections.CASCADING_OPTIONS_PER_SELECTION_SQL,
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    folder = tables(scale)
    job, sql = CASES[name]
    actual = [tuple(r) for r in job(spark, folder).collect()]
    expected = duckdb_rows(folder, sql)
    assert_same_rows(actual, expected)
