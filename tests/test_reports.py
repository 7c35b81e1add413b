"""Test dashboards and forecasts on small, hand-checkable datasets and verify their physical plans."""

from datetime import date

import pytest

from forecourt.operators import trend
from forecourt.operators.months import fill_missing_months
from forecourt.operators.segments import VALUE_LABELS
from forecourt.plans import (
    cleaning,
    dashboard,
    forecasting,
    maintenance,
    profiling,
    revenue_model,
    segmentation,
    uploads,
)
from forecourt.runtime import create_local_df
from tests.support import assert_same_rows, physical_plan, read_report, make_sales_df


def test_dashboard_filters_by_region(spark, tmp_path):
    rows = [
        dict(
            sale_id="1",
            sale_date=date(2026, 1, 5),
            region="North",
            brand="B",
            units_sold=1,
            revenue=30,
        ),
        dict(
            sale_id="2",
            sale_date=date(2026, 3, 5),
            region="North",
            brand="A",
            units_sold=2,
            revenue=30,
        ),
        dict(sale_id="3", region="North", revenue=90),
        dict(sale_id="4", region="South", brand="C", fuel_type="CNG", revenue=500),
    ]
    kpis = dashboard.run_dashboard(make_sales_df(spark, rows), tmp_path, region="North")
    assert_same_rows(kpis, [("region", "North", 3, 150, 3, 50.0, "A")])
    assert_same_rows(
        read_report(spark, tmp_path, "sales").select("Sale ID"), [(1,), (2,), (3,)]
    )
    summaries = (
        read_report(spark, tmp_path, "summaries").groupBy("dimension").sum("revenue")
    )
    assert_same_rows(summaries, [("month", 60), ("brand", 60), ("region", 150)])


@pytest.fixture
def monthly(spark):
    rows = [
        ("gappy", date(2025, 10, 1), 30),
        ("gappy", date(2025, 12, 1), 12),
        ("single", date(2025, 1, 1), 7),
    ]
    return create_local_df(spark, rows, "name string, month date, revenue bigint")


def test_forecast_ignores_missing_months_unless_gap_filled(monthly):
    def forecast_next_month(df):
        return trend.forecast(df, ["name"], horizon=1).select(
            "name", "month", "history_months", "forecast_revenue"
        )

    flat_forecast = ("single", date(2025, 2, 1), 1, 7.0)
    assert_same_rows(
        forecast_next_month(monthly),
        [("gappy", date(2026, 1, 1), 2, -6.0), flat_forecast],
    )
    assert_same_rows(
        forecast_next_month(fill_missing_months(monthly, ["name"])),
        [("gappy", date(2026, 1, 1), 3, -4.0), flat_forecast],
    )


def test_r_squared_is_null_for_constant_series(monthly):
    fits = trend.fit_trend(monthly, ["name"]).select("name", "r2").distinct()
    assert_same_rows(fits, [("gappy", 1.0), ("single", None)])


@pytest.mark.parametrize(
    "query, expected",
    [
        (dashboard.sales_dashboard_job, [("all", "All Regions", 0, 0, 0, None, None)]),
        (revenue_model.history_precheck, [(0, 0, 0, 0, 0, None, None, 0)]),
        (
            profiling.quality_scorecard,
            [(name, 0, 11, 0, 0.0, 0, 0, 100.0) for name in profiling.MONITORED_TABLES],
        ),
        (cleaning.clean_sales_job, []),
        (dashboard.monthly_revenue_dense, []),
        (dashboard.dealer_scorecard, []),
        (forecasting.revenue_forecast_job, []),
        (maintenance.monthly_folder_refresh, []),
        (segmentation.channel_segmentation_job, []),
        (
            segmentation.segment_profile,
            [(name, n, 0, *[None] * 7) for n, name in enumerate(VALUE_LABELS, 1)],
        ),
        (segmentation.refine_channel_groups, []),
        (uploads.csv_file_manifest, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_tables(spark, empty_dir, query, expected):
    assert_same_rows(query(spark, empty_dir), expected)


def test_top_models_uses_partial_window_group_limit(spark, sample_dir):
    assert "row_number(), 4, Partial" in physical_plan(
        dashboard.top_models_per_brand(spark, sample_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = physical_plan(forecasting.monthly_trend_fit(spark, sample_dir))
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    (read_schema,) = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert (
        "GreaterThan(units_sold,0)" in pushed_filters
        and "IsNotNull(sale_date)" in pushed_filters
    )
    assert "dealer" not in read_schema


@pytest.mark.parametrize(
    "query",
    [
        dashboard.channel_monthly_dense,
        dashboard.dealer_fuel_pivot,
        dashboard.top_models_per_brand,
        dashboard.approx_dealer_reach,
        forecasting.forecast_backtest,
        profiling.missing_by_column,
        profiling.conflicting_sale_ids,
        segmentation.discount_sensitivity,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_use_single_scan_without_joins_or_python_udfs(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert "partial_" in plan
    assert not any(
        operator in plan for operator in ("Join", "Cartesian", "Python", "Arrow")
    )
