"""Monthly time series. Each series has one row per month, so window partitions stay small at any scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.operators.kpis import totals


def monthly_totals(sales_df: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales by series and ``month``, excluding rows with a null date or series key. Gaps are not filled."""
    valid_df = sales_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*series_keys, "sale_date"))
    )
    return totals(valid_df, *series_keys, month_start("sale_date").alias("month"))


def fill_missing_months(
    monthly_df: DataFrame, series_keys: Sequence[str] = (), until: Column | None = None
) -> DataFrame:
    """Zero-fill the missing months of each series, through its last month or ``until`` if given.

    Each row is exploded over the gap that follows it, which avoids a join to a calendar table.
    """
    next_month = F.lead("month").over(Window.partitionBy(*series_keys).orderBy("month"))
    gap_end = F.coalesce(
        F.add_months(next_month, -1), "month" if until is None else until
    )
    exploded_df = monthly_df.withColumn("_gap_end", gap_end).selectExpr(
        "*", "explode(sequence(month, _gap_end, INTERVAL 1 MONTH)) AS _month"
    )
    metric_exprs = [
        f"if(_month = month, {name}, 0) AS {name}"
        for name in monthly_df.columns
        if name not in (*series_keys, "month")
    ]
    return exploded_df.selectExpr(*series_keys, "_month AS month", *metric_exprs)


def to_month_end(monthly_df: DataFrame) -> DataFrame:
    """Replace ``month`` with ``month_end``, the last day of the month."""
    return monthly_df.withColumn("month", F.last_day("month")).withColumnRenamed(
        "month", "month_end"
    )


def find_best_and_worst_months(
    monthly_df: DataFrame, series_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the highest- and lowest-revenue months of each series, breaking ties by earliest month."""
    extremes_df = monthly_df.groupBy(*series_keys).agg(
        F.count("*").alias("months"),
        F.expr("min(struct(-revenue AS shortfall, month, revenue)) AS peak"),
        F.expr("min(struct(revenue, month)) AS low"),
    )
    return extremes_df.selectExpr(
        *series_keys,
        "months",
        "peak.month AS peak_month",
        "peak.revenue AS peak_revenue",
        "low.month AS low_month",
        "low.revenue AS low_revenue",
    )
