"""Linear trends in monthly revenue. All series are fitted at once using SQL aggregates.

The input has one ``revenue`` row per series and ``month``. The time index is based on row number, so
missing months are skipped; call ``fill_missing_months`` first to treat them as zero revenue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import error_metrics

HORIZON = 3

_MIN_TRAINING_MONTHS = 2


def _with_month_index(monthly_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return monthly revenue with a zero-based month index ``t`` and the series length ``history_months``."""
    series_window = Window.partitionBy(*series_keys)
    return monthly_df.select(
        *series_keys,
        "month",
        (F.row_number().over(series_window.orderBy("month")) - 1).alias("t"),
        "revenue",
        F.count("*").over(series_window).cast("int").alias("history_months"),
    )


def _with_linear_fit(
    indexed_df: DataFrame, series_keys: Sequence[str], is_training: Column
) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``fitted`` from the training rows. A single training month gives slope 0."""
    series_window = Window.partitionBy(*series_keys)
    revenue = F.when(is_training, F.col("revenue"))
    coefficients = {
        "slope": F.coalesce(F.regr_slope(revenue, "t").over(series_window), F.lit(0.0)),
        "intercept": F.coalesce(
            F.regr_intercept(revenue, "t").over(series_window),
            F.avg(revenue).over(series_window),
        ),
    }
    return indexed_df.withColumns(coefficients).withColumn(
        "fitted", F.expr("intercept + slope * t")
    )


def fit_trend(monthly_df: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Return monthly ``fitted`` values with each series' coefficients and in-sample ``r2`` (null if constant)."""
    series_window = Window.partitionBy(*series_keys)
    mse = F.avg(F.expr("pow(revenue - fitted, 2)")).over(series_window)
    r2 = 1 - F.try_divide(mse, F.var_pop("revenue").over(series_window))
    fitted_df = _with_linear_fit(
        _with_month_index(monthly_df, series_keys), series_keys, F.lit(True)
    )
    return fitted_df.select(
        *series_keys,
        "month",
        "t",
        "revenue",
        "fitted",
        "slope",
        "intercept",
        r2.alias("r2"),
    )


def forecast(
    monthly_df: DataFrame, series_keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Extrapolate each series' trend ``horizon`` months past its last month. Forecasts are not clipped at zero."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    latest_df = _with_linear_fit(
        _with_month_index(monthly_df, series_keys), series_keys, F.lit(True)
    ).filter("t = history_months - 1")
    return latest_df.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).selectExpr(
        *series_keys,
        "horizon",
        "add_months(month, horizon) AS month",
        "history_months",
        "slope",
        "intercept + slope * (t + horizon) AS forecast_revenue",
    )


def backtest(
    monthly_df: DataFrame, series_keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Hold out each series' last ``horizon`` months, forecast them from earlier months and compute error metrics.

    Series with fewer than two training months are excluded.
    """
    indexed_df = _with_month_index(monthly_df, series_keys).withColumn(
        "train_months", F.col("history_months") - horizon
    )
    eligible_df = indexed_df.filter(F.col("train_months") >= _MIN_TRAINING_MONTHS)
    holdout_df = _with_linear_fit(
        eligible_df, series_keys, F.expr("t < train_months")
    ).filter("t >= train_months")
    return holdout_df.groupBy(*series_keys, "train_months").agg(
        F.sum("revenue").alias("actual_total"),
        F.sum("fitted").alias("forecast_total"),
        *error_metrics(F.col("revenue"), F.col("fitted")),
    )
