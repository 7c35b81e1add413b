"""Approximate profiling for very large tables. Each estimate takes one scan and shuffles only sketches."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start
from forecourt.functions.hashing import row_hash
from forecourt.functions.measures import total
from forecourt.functions.names import column, quoted
from forecourt.functions.text import fold
from forecourt.operators.points import as_literal
from forecourt.operators.reshape import group_by_column_name, aggregate_per_column
from forecourt.operators.validity import null_invalid_numbers

# A HyperLogLog sketch with 2**bits registers has a standard error of 1.04 / sqrt(2**bits).
PROFILE_BITS = 16
REACH_BITS = 14

# Number of evenly spaced quantiles used to summarise a shard. This adds at most half a step of rank error to the
# median, and approximating the quantiles adds at most another quarter step.
MEDIAN_STEPS = 1_000

WHOLE_ROW = "(row)"
WHOLE_HISTORY = "all"

# Merging sketches from a million tasks would overload a single reducer, so pre-merge them into this many shards.
_MERGE_SHARDS = 1024


def _aggregate_per_shard(
    df: DataFrame, aggs: Mapping[str, Sequence[Column]]
) -> DataFrame:
    return aggregate_per_column(
        df.withColumn("_shard", F.spark_partition_id() % _MERGE_SHARDS),
        aggs,
        ["_shard"],
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return non-null (``filled``) and approximate distinct counts per column, and for whole rows as ``(row)``."""

    def build_aggs(count_expr: Column, hash_expr: Column) -> list[Column]:
        return [
            count_expr.alias("filled"),
            F.hll_sketch_agg(hash_expr, PROFILE_BITS).alias("sketch"),
        ]

    columns = {name: column(name) for name in df.columns}
    aggs = {
        name: build_aggs(F.count(col), F.when(F.isnotnull(col), F.xxhash64(col)))
        for name, col in columns.items()
    }
    aggs[WHOLE_ROW] = build_aggs(F.count("*"), row_hash(*columns.values()))
    shards_df = _aggregate_per_shard(df, aggs)
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), total("filled")
    )
    return group_by_column_name(shards_df, aggs).agg(
        total("filled").alias("filled"), estimate.alias("distinct_estimate")
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Estimate each column's median (``median_estimate``) over the values that pass ``rules``.

    Also returns the number of ``valid_values`` and the number of rows that need imputing (``to_fill``).
    """
    probabilities = as_literal((np.arange(MEDIAN_STEPS) + 0.5) / MEDIAN_STEPS)
    aggs = {
        name: [
            F.count(column(name)).alias("valid_values"),
            F.count_if(F.isnull(column(name))).alias("to_fill"),
            F.percentile_approx(
                column(name).cast("double"), probabilities, 4 * MEDIAN_STEPS
            ).alias("quantiles"),
        ]
        for name in columns
    }
    shards_df = _aggregate_per_shard(null_invalid_numbers(df, rules), aggs)
    quantiles_df = shards_df.select(
        "*", F.posexplode_outer("quantiles").alias("step", "quantile")
    )
    is_first_step = F.coalesce("step", F.lit(0)) == 0
    counts = [
        total(F.when(is_first_step, F.col(name))).alias(name)
        for name in ("valid_values", "to_fill")
    ]
    median = F.percentile("quantile", 0.5, F.col("valid_values")).alias(
        "median_estimate"
    )
    return group_by_column_name(quantiles_df, columns).agg(*counts, median)


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's normalised values (``category``) with a relative frequency of at least ``support``.

    False positives are possible, but none below half of ``support``. The sketch's error is under a tenth
    of ``support``, so a threshold midway between the two bounds satisfies both guarantees.
    """
    top_k = int(2 / support)
    max_items_tracked = int(40 / support)
    normalised_df = df.select([fold(column(name)).alias(name) for name in columns])
    aggs = {
        name: [
            F.count(column(name)).alias("filled"),
            F.expr(
                f"approx_top_k_accumulate({quoted(name)}, {max_items_tracked}) AS sketch"
            ),
        ]
        for name in columns
    }
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
    )
    return (
        _aggregate_per_shard(normalised_df, aggs)
        .groupBy("column_name")
        .agg(F.sum("filled").alias("filled"), top_items)
        .select(
            "column_name", "filled", F.inline("top").alias("category", "count_estimate")
        )
        .filter(
            F.isnotnull("category")
            & (F.col("count_estimate") >= F.col("filled") * (0.75 * support))
        )
        .drop("filled")
    )


def estimate_dealer_reach(sales_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct dealers per brand, for each month (``period``) and across ``all`` months.

    The all-time estimate merges the monthly sketches, so the sales are scanned only once.
    """
    valid_df = sales_df.filter(
        "brand IS NOT NULL AND dealer IS NOT NULL AND sale_date IS NOT NULL"
    )
    monthly_df = valid_df.groupBy("brand", month_start("sale_date").alias("month")).agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg(F.xxhash64("dealer"), REACH_BITS).alias("dealers"),
    )
    periods_df = monthly_df.withColumn(
        "period", F.explode(F.array(month_label("month"), F.lit(WHOLE_HISTORY)))
    )
    return periods_df.groupBy("brand", "period").agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("dealers")).alias("dealers_estimate"),
    )
