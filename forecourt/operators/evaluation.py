"""Evaluate model predictions. Scored DataFrames have the columns ``actual``, ``predicted`` and ``residual``."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import error_metrics, r_squared
from forecourt.operators.quantiles import exact_quantiles
from forecourt.runtime import run_in_parallel, create_local_df

DENSITY_POINTS = 200

_DENSITY_GRID_SIZE = 2**14


def compute_regression_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute test row counts and regression metrics for each ``by`` group in a single pass."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("test_rows"),
        F.count_if(actual == 0).alias("zero_revenue_rows"),
        *error_metrics(actual, predicted),
        r_squared(actual, predicted).alias("r2"),
    )


def _bin_count(count: int, value_range: float, iqr: float) -> int:
    """Return the larger of the bin counts given by Sturges' rule and the Freedman-Diaconis rule."""
    if not value_range:
        return min(count, 1)
    widths = [value_range / (math.log2(count) + 1), 2 * iqr / math.cbrt(count)]
    return math.ceil(value_range / min(width for width in widths if width > 0))


def compute_histogram(df: DataFrame, column_name: str) -> DataFrame:
    """Compute an equal-width histogram of a materialised DataFrame's column, including empty bins.

    Bins are numbered from 1. ``lower_bound`` is inclusive; ``upper_bound`` is exclusive except in the last bin.
    """
    (count, min_value, max_value), (q1, q3) = run_in_parallel(
        df.sparkSession,
        lambda: df.agg(F.count(column_name), F.min(column_name), F.max(column_name))
        .fillna(0)
        .first(),
        lambda: exact_quantiles(df, [column_name], [0.25, 0.75]).get(
            column_name, [0.0, 0.0]
        ),
    )
    num_bins = _bin_count(count, max_value - min_value, q3 - q1)
    bin_width = (max_value - min_value) / num_bins if max_value > min_value else 1.0

    def get_bin_edge(edge_index: Column) -> Column:
        return F.when(edge_index >= num_bins, float(max_value)).otherwise(
            edge_index * bin_width + min_value
        )

    # Floating-point division can put a value in the wrong bin, so compare it directly with the nearest edge.
    value = F.col(column_name)
    nearest_edge_index = F.rint((value - min_value) / bin_width).cast("bigint")
    bin_index = F.least(
        nearest_edge_index - (value < get_bin_edge(nearest_edge_index)).cast("int"),
        F.lit(num_bins - 1),
    )
    binned_df = df.filter(value.isNotNull()).select(
        bin_index.alias("id"), F.lit(1).alias("hits")
    )
    counts_df = (
        binned_df.union(df.sparkSession.range(num_bins).withColumn("hits", F.lit(0)))
        .groupBy("id")
        .sum("hits")
    )
    return counts_df.select(
        (F.col("id") + 1).cast("int").alias("bin"),
        get_bin_edge(F.col("id")).alias("lower_bound"),
        get_bin_edge(F.col("id") + 1).alias("upper_bound"),
        F.col("sum(hits)").alias("row_count"),
    )


def estimate_density(
    df: DataFrame, column_name: str, num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel ``density`` estimate at evenly spaced points across a column's range.

    The bandwidth follows Scott's rule. Values are first aggregated into narrow bins, each represented by
    its mean, so the smoothing cost is independent of the row count. Returns an empty DataFrame if the
    values have zero variance.
    """
    schema = f"{column_name} double, density double"
    count, min_value, max_value, stddev = df.agg(
        F.count(column_name),
        F.min(column_name),
        F.max(column_name),
        F.stddev(column_name),
    ).first()
    if min_value == max_value:
        return create_local_df(df.sparkSession, [], schema)
    grouped_by_bin = df.filter(F.isnotnull(column_name)).groupBy(
        F.width_bucket(
            column_name, F.lit(min_value), F.lit(max_value), _DENSITY_GRID_SIZE
        )
    )
    _, bin_means, bin_counts = np.array(
        grouped_by_bin.agg(F.avg(column_name), F.count("*")).collect()
    ).T
    bandwidth = stddev * count**-0.2
    weights = bin_counts / (count * bandwidth * math.sqrt(2 * math.pi))
    curve = [
        (x, weights @ np.exp(-0.5 * ((x - bin_means) / bandwidth) ** 2))
        for x in np.linspace(min_value, max_value, num_points)
    ]
    return create_local_df(df.sparkSession, curve, schema)
