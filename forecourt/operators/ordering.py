"""Exact ranks and medians for groups of any size.

A window over an entire group runs in a single task. To avoid that, rows are range-partitioned and
each partition is sorted independently. Per-partition subtotals then give each partition's offset
within its group. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.reshape import value_counts
from forecourt.runtime import checkpoint


def _slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Range-partition ``df`` and return the rows, tagged with their partition ID ``_slice``, and partition stats.

    The stats hold ``_weight``, ``_offset`` and the group's ``_total`` for each group and partition.
    """
    # Range boundaries are sampled, so checkpoint to give every consumer the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    subtotals_df = partitioned_df.groupBy(*by, "_slice").agg(
        F.sum(weight).alias("_weight")
    )
    return partitioned_df, subtotals_df.withColumns(
        {
            "_offset": F.sum("_weight").over(group_window.orderBy("_slice"))
            - F.col("_weight"),
            "_total": F.sum("_weight").over(group_window),
        }
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order_by`` should produce no ties."""
    partitioned_df, offsets_df = _slices(df, by, order_by, F.lit(1))
    local_rank = F.row_number().over(
        Window.partitionBy(*by, "_slice").orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, [*by, "_slice"]).select(
        *df.columns, (F.col("_offset") + local_rank).alias(name)
    )


def group_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of non-null values per ``by`` group and ``column_name``, for any group count."""
    keys = [*by, "column_name"]
    counts_df, offsets_df = _slices(
        value_counts(df, columns, by, "double"), keys, ["value"], F.col("row_count")
    )
    # The middle one or two values are those whose cumulative count range includes the group's midpoint.
    median_partitions_df = offsets_df.filter(
        "_total BETWEEN 2 * _offset AND 2 * (_offset + _weight)"
    )
    running_count = F.sum("row_count").over(
        Window.partitionBy(*keys, "_slice").orderBy("value")
    )
    cumulative_df = counts_df.join(median_partitions_df, [*keys, "_slice"]).withColumn(
        "_end", F.col("_offset") + running_count
    )
    middle_values_df = cumulative_df.filter(
        "_total BETWEEN 2 * (_end - row_count) AND 2 * _end"
    )
    return middle_values_df.groupBy(*keys).agg(F.avg("value").alias("median"))
