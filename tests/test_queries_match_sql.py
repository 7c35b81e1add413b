"""Test that every query expressible in SQL returns the same columns, types and rows as its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forecourt.operators import joins, spelling
from forecourt.plans import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    forecasting,
    forecasting_sql,
    maintenance,
    maintenance_sql,
    profiling,
    profiling_sql,
    revenue_model,
    revenue_model_sql,
    segmentation,
    segmentation_sql,
    uploads,
    uploads_sql,
)
from forecourt.streaming import feed, feed_sql, sales, sales_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    cleaning.clean_sales_job: cleaning_sql.CLEANED_SALES,
    cleaning.clean_sales_day_first: cleaning_sql.CLEANED_SALES_DAY_FIRST,
    cleaning.clean_sales_missing_as_category: cleaning_sql.CLEANED_SALES_WITH_MISSING_CATEGORY,
    cleaning.clean_stock_job: cleaning_sql.CLEANED_STOCK,
    cleaning.cleaning_audit_log: cleaning_sql.AUDIT_LOG,
    cleaning.quality_summary_report: cleaning_sql.QUALITY_SUMMARY,
    cleaning.cleaning_impact_on_revenue: cleaning_sql.CLEANING_IMPACT,
    cleaning.drop_duplicate_rows: cleaning_sql.DISTINCT_EXPORT_ROWS,
    cleaning.drop_near_duplicates: cleaning_sql.MERGED_NEAR_DUPLICATES,
    cleaning.standardize_text: cleaning_sql.STANDARDIZED_STOCK_TEXT,
    cleaning.canonical_spelling: cleaning_sql.CANONICAL_SPELLINGS,
    cleaning.parse_mixed_dates: cleaning_sql.MONTH_AND_DAY_FIRST_DATES,
    cleaning.null_invalid_numbers: cleaning_sql.VALID_AMOUNTS,
    cleaning.impute_median: cleaning_sql.MEDIAN_FILLED_AMOUNTS,
    cleaning.impute_mode: cleaning_sql.MODE_FILLED_STOCK_TEXT,
    cleaning.recompute_revenue: cleaning_sql.RECOMPUTED_REVENUE,
    profiling.quality_scorecard: profiling_sql.QUALITY_BY_TABLE,
    profiling.quality_score_by_dealer: profiling_sql.QUALITY_BY_DEALER,
    profiling.missing_by_column: profiling_sql.COLUMNS_WITH_NULLS,
    profiling.duplicate_row_groups: profiling_sql.DUPLICATE_ROWS,
    profiling.conflicting_sale_ids: profiling_sql.CONFLICTING_IDS,
    profiling.text_inconsistency_by_column: profiling_sql.TEXT_INCONSISTENCY,
    profiling.spelling_variants: profiling_sql.SPELLING_VARIANTS,
    profiling.date_layout_profile: profiling_sql.DATE_FORMAT_PROFILE,
    profiling.rule_violation_counts: profiling_sql.RULE_VIOLATIONS,
    profiling.column_fill_values: profiling_sql.IMPUTATION_PREVIEW,
    uploads.csv_load_typed: uploads_sql.LOADED_SALES,
    uploads.csv_rejected_lines: uploads_sql.REJECTED_LINES,
    uploads.csv_file_manifest: uploads_sql.FILE_MANIFEST,
    uploads.csv_column_roles: uploads_sql.COLUMN_ROLES,
    uploads.csv_export_round_trip: uploads_sql.EXPORTED_STOCK,
    uploads.resumable_file_load: uploads_sql.STORED_TOTALS_BY_FILE,
    uploads.csv_to_dashboard_run: uploads_sql.UPLOAD_KPIS,
    uploads.clean_each_file_report: uploads_sql.QUALITY_BY_FILE,
    maintenance.sales_upsert: maintenance_sql.MERGED_SALES,
    maintenance.monthly_folder_refresh: maintenance_sql.MONTHS_BEFORE_AND_AFTER,
    dashboard.sales_dashboard_job: dashboard_sql.REGION_KPIS,
    dashboard.sales_summary_tables: dashboard_sql.SUMMARIES,
    dashboard.monthly_revenue_dense: dashboard_sql.DENSE_MONTHLY_REVENUE,
    dashboard.channel_monthly_dense: dashboard_sql.DENSE_CHANNEL_MONTHS,
    dashboard.peak_and_low_months: dashboard_sql.BEST_AND_WORST_MONTHS,
    dashboard.top_models_per_brand: dashboard_sql.TOP_MODELS,
    dashboard.dealer_scorecard: dashboard_sql.DEALER_KPIS,
    dashboard.dealer_fuel_pivot: dashboard_sql.DEALER_FUEL_PIVOT,
    dashboard.category_value_counts: dashboard_sql.VALUE_COUNTS,
    segmentation.channel_features: segmentation_sql.CHANNEL_FEATURES,
    segmentation.scaled_channel_features: segmentation_sql.SCALED_FEATURES,
    segmentation.discount_sensitivity: segmentation_sql.DISCOUNT_RESPONSE,
    segmentation.group_profile: segmentation_sql.GROUP_PROFILE,
    segmentation.group_fuel_share: segmentation_sql.GROUP_FUEL_SHARES,
    forecasting.revenue_forecast_job: forecasting_sql.TOTAL_FORECAST,
    forecasting.monthly_trend_fit: forecasting_sql.TREND_FIT,
    forecasting.forecast_by_channel: forecasting_sql.CHANNEL_FORECASTS,
    forecasting.forecast_by_model_dense: forecasting_sql.DENSE_MODEL_FORECASTS,
    forecasting.forecast_backtest: forecasting_sql.DEALER_BACKTEST,
    forecasting.raw_export_to_forecast: forecasting_sql.CLEANED_REGION_FORECASTS,
    revenue_model.history_precheck: revenue_model_sql.SALES_HISTORY_PROFILE,
    revenue_model.sanity_filter_sales: revenue_model_sql.PLAUSIBLE_SALES,
    revenue_model.train_test_split: revenue_model_sql.TRAIN_TEST_SPLIT,
    revenue_model.encode_quote_features: revenue_model_sql.ENCODED_QUOTES,
    feed.stream_dedup_feed: feed_sql.DISTINCT_MESSAGES,
    feed.stream_monthly_revenue: feed_sql.CURRENT_MONTHLY_REVENUE,
    feed.stream_quality_monitor: feed_sql.DAILY_FEED_QUALITY,
    sales.stream_region_kpis: dashboard_sql.REGION_KPIS,
    sales.stream_channel_features: segmentation_sql.CHANNEL_FEATURES,
    sales.stream_clean_sales: sales_sql.SALES_CLEANED_FROM_HISTORY,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Return a future for each selected comparison. They run concurrently because one alone leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def compare(query, tables):
        assert_matches_sql(
            query(spark, data_dirs[tables]), SQL_BY_QUERY[query], data_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["query"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize(
    "query",
    [
        cleaning.canonical_spelling,
        uploads.csv_load_typed,
        revenue_model.encode_quote_features,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_when_lookups_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(spelling, "INLINE_SPELLINGS", 0)
    assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
