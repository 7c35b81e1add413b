"""Revenue forecasts from monthly linear trends, overall and per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.operators import trend
from forecourt.operators.channels import CHANNEL_KEYS
from forecourt.operators.cleaning import clean
from forecourt.operators.history import filter_plausible_sales
from forecourt.operators.kpis import totals
from forecourt.operators.months import fill_missing_months, monthly_totals
from forecourt.plans.cleaning import DAY_FIRST_SALES_SETTINGS
from forecourt.runtime import checkpoint, run_in_parallel, new_staging_path
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.tables import read_table


def run_forecast(
    sales: DataFrame,
    output_dir: str,
    series: Sequence[str] = (),
    horizon: int = trend.HORIZON,
) -> DataFrame:
    """Forecast revenue from plausible sales, overall or per ``series``, and return the forecast.

    Writes ``forecast.csv``, and ``trend.csv`` with the monthly history, fitted values and R-squared.
    """
    out = OutputFolder(sales.sparkSession, output_dir)
    monthly = checkpoint(monthly_totals(filter_plausible_sales(sales), series))
    return run_in_parallel(
        out.spark,
        lambda: out.csv("forecast", trend.forecast(monthly, series, horizon)),
        lambda: out.csv("trend", trend.fit_trend(monthly, series)),
    )[0]


def _read_booked_sales(
    spark: SparkSession, data_dir: str, series: Sequence[str] = ()
) -> DataFrame:
    """Read only the forecast inputs. Booked rows sharing an ID are identical, so deduplication is unaffected."""
    sales = read_table(spark, data_dir, "vehicle_sales")
    return sales.select(
        "sale_id", "sale_date", *series, "units_sold", "unit_price", "revenue"
    )


def revenue_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total revenue for the next three months."""
    return run_forecast(
        _read_booked_sales(spark, data_dir), new_staging_path(spark, "forecast")
    ).select("month", "forecast_revenue")


def monthly_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its fitted linear trend, slope and goodness of fit."""
    return trend.fit_trend(
        monthly_totals(filter_plausible_sales(_read_booked_sales(spark, data_dir)))
    )


def forecast_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per channel, fitting a separate trend to each."""
    monthly = monthly_totals(
        filter_plausible_sales(_read_booked_sales(spark, data_dir, CHANNEL_KEYS)),
        CHANNEL_KEYS,
    )
    return OutputFolder.fresh(spark, "channel-forecast").table(
        "forecast", trend.forecast(monthly, CHANNEL_KEYS)
    )


def forecast_by_model_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three months of revenue per model and region, zero-filling months without sales.

    Every series extends to the last month of the full history, so a model that stopped selling trends down.
    """
    series = ("brand", "model", "region")
    dated_sales = filter_plausible_sales(
        _read_booked_sales(spark, data_dir, series).filter("sale_date IS NOT NULL")
    )
    monthly = checkpoint(
        totals(dated_sales, *series, month_start("sale_date").alias("month"))
    )
    last_month = F.lit(monthly.agg(F.max("month")).first()[0]).cast("date")
    dense_monthly = fill_missing_months(
        monthly.dropna(subset=series), series, until=last_month
    )
    return trend.forecast(dense_monthly, series).drop("horizon", "slope")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each dealer's trend forecast, holding out its last three months."""
    series = ("dealer",)
    return trend.backtest(
        monthly_totals(
            filter_plausible_sales(_read_booked_sales(spark, data_dir, series)), series
        ),
        series,
    )


def raw_export_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the manually entered sales export and forecast three months of revenue per region."""
    out = OutputFolder.fresh(spark, "export-forecast")
    raw_sales = read_table(spark, data_dir, "vehicle_sales_raw")
    cleaned_sales = out.table(
        "cleaned", clean(raw_sales, DAY_FIRST_SALES_SETTINGS).rows
    )
    return run_forecast(cleaned_sales, out.root, series=["region"]).drop(
        "horizon", "slope"
    )
