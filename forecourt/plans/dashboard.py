"""The sales dashboard job and related reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import kpis
from forecourt.operators.channels import CHANNEL_KEYS
from forecourt.operators.months import (
    to_month_end,
    fill_missing_months,
    monthly_totals,
    find_best_and_worst_months,
)
from forecourt.operators.sketches import estimate_dealer_reach
from forecourt.runtime import checkpoint, run_in_parallel, new_staging_path
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SALES_CATEGORIES
from forecourt.sources.tables import read_table, with_export_headers

# Maps each pivot column name to its fuel type.
FUEL_COLUMNS = {
    "petrol": "Petrol",
    "diesel": "Diesel",
    "cng": "CNG",
    "electric": "Electric",
}


def run_dashboard(
    sales: DataFrame, output_dir: str, region: str | None = None
) -> DataFrame:
    """Write the dashboard for all sales or for one ``region``, and return its KPIs.

    Writes ``kpis.csv``, ``summaries.csv`` partitioned by dimension, and the flat ``sales.csv``.
    """
    out = OutputFolder(sales.sparkSession, output_dir)
    if region is not None:
        sales = sales.filter(F.col("region") == region)

    def write_aggregates() -> DataFrame:
        cube = checkpoint(kpis.build_dashboard_cube(sales))
        all_kpis = kpis.region_kpis(cube)
        report_kpis = (
            all_kpis if region is None else all_kpis.filter("scope = 'region'")
        )
        return run_in_parallel(
            out.spark,
            lambda: out.report("kpis", report_kpis, "scope", "region"),
            lambda: _write_summaries(cube, out),
        )[0]

    return run_in_parallel(
        out.spark,
        write_aggregates,
        lambda: out.csv("sales", with_export_headers(sales)),
    )[0]


def _write_summaries(cube: DataFrame, out: OutputFolder) -> DataFrame:
    sorted_summaries = kpis.summarize_by_dimension(cube).sortWithinPartitions(
        "dimension", "position"
    )
    return out.csv("summaries", sorted_summaries, partition_by=["dimension"])


def sales_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units, average order value and top brand, overall and per region."""
    return run_dashboard(
        read_table(spark, data_dir, "vehicle_sales"),
        new_staging_path(spark, "dashboard"),
    )


def sales_summary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue by month, by brand, by region and by fuel type."""
    cube = kpis.build_dashboard_cube(read_table(spark, data_dir, "vehicle_sales"))
    return _write_summaries(cube, OutputFolder.fresh(spark, "summaries"))


def monthly_revenue_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, zero-filling months without sales."""
    monthly = monthly_totals(read_table(spark, data_dir, "vehicle_sales")).drop("units")
    return to_month_end(fill_missing_months(monthly))


def channel_monthly_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's monthly totals, zero-filling gaps between its first and last month."""
    return to_month_end(
        fill_missing_months(
            monthly_totals(read_table(spark, data_dir, "vehicle_sales"), CHANNEL_KEYS),
            CHANNEL_KEYS,
        )
    )


def peak_and_low_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest- and lowest-revenue month for each brand and region."""
    series = ("brand", "region")
    return find_best_and_worst_months(
        monthly_totals(read_table(spark, data_dir, "vehicle_sales"), series), series
    )


def top_models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top three models by revenue."""
    return kpis.top_models(read_table(spark, data_dir, "vehicle_sales"))


def dealer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs, revenue rank and revenue share for each dealer."""
    return kpis.dealer_kpis(read_table(spark, data_dir, "vehicle_sales"))


def dealer_fuel_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each dealer's revenue by fuel type, as amounts and percentages."""
    return kpis.pivot_revenue(
        read_table(spark, data_dir, "vehicle_sales"),
        "dealer",
        "fuel_type",
        FUEL_COLUMNS,
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for brand, model, fuel type, region and dealer."""
    return kpis.ranked_value_counts(
        read_table(spark, data_dir, "vehicle_sales"), SALES_CATEGORIES
    )


def approx_dealer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct dealers that sold each brand, per month and overall."""
    return estimate_dealer_reach(read_table(spark, data_dir, "vehicle_sales"))
