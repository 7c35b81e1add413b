"""Data quality metrics: missing values, duplicate rows, inconsistent text and an overall score from 0 to 100."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import total
from forecourt.functions.names import quoted
from forecourt.functions.text import fold, strip
from forecourt.operators.duplicates import OCCURRENCE_COUNT_COL
from forecourt.operators.missing import count_nulls_per_row
from forecourt.operators.reshape import group_by_column_name, cells
from forecourt.operators.roles import Roles, guess_id_column

# Score penalties, multiplied by the missing cell percentage, duplicates per row and inconsistent entries per row.
MISSING_PENALTY = 2
DUPLICATE_PENALTY = 100
INCONSISTENCY_PENALTY = 20

# Maps each before/after summary label to its snapshot column, in display order.
SUMMARY_METRICS = {
    "Rows": "row_count",
    "Missing Cells": "missing_cells",
    "Missing %": "missing_pct",
    "Duplicate Rows": "duplicate_rows",
    "Inconsistent Text Entries": "inconsistent_text",
    "Data Quality Score": "score",
}

# Approximate limit on the distinct rows or text values aggregated per task, to bound memory use.
KEYS_PER_TASK = 1_000_000

# Hot key detection: rows sampled per KEYS_PER_TASK rows, and the sample count at which a row is considered frequent.
_DRAWS_PER_TASK, _FREQUENT_DRAWS = 100, 20

_COUNTS = ("row_count", "missing_cells", "duplicate_rows", "inconsistent_text")
_TEXT_COUNTS = (
    "filled",
    "padded",
    "lone_variants",
    "inconsistent",
    "distinct_written",
    "distinct_folded",
)


class PrecomputedStats(NamedTuple):
    """Table statistics from earlier steps. Each one saves a scan when computing the quality snapshot.

    Attributes:
        size: Number of rows, ignoring occurrence counts.
        totals: ``row_count``, ``missing_cells`` and ``duplicate_rows``, with one row per group.
        spellings: The ``value_counts`` of the columns in ``spelled``. A value may appear in multiple rows.
    """

    size: int | None = None
    totals: DataFrame | None = None
    spellings: DataFrame | None = None
    spelled: Sequence[str] = ()


_NO_PRECOMPUTED_STATS = PrecomputedStats()


def _preaggregate_frequent_rows(weighted_df: DataFrame, count: int) -> DataFrame:
    """Pre-aggregate hot keys map-side in a DataFrame of ``count`` mostly distinct rows.

    Pre-aggregating every row would hold a task's entire input in memory for little benefit. Hot keys are detected
    by sampling, which only affects where rows are aggregated, so counts remain exact.
    """
    if count <= KEYS_PER_TASK:
        return weighted_df
    columns = [
        quoted(name) for name in weighted_df.columns if name != OCCURRENCE_COUNT_COL
    ]
    row_hash = F.xxhash64(*columns)
    sample_counts_df = (
        weighted_df.sample(_DRAWS_PER_TASK / KEYS_PER_TASK, seed=0)
        .groupBy(row_hash)
        .count()
    )
    hot_keys = [
        key
        for key, _ in sample_counts_df.filter(
            F.col("count") >= _FREQUENT_DRAWS
        ).collect()
    ]
    if not hot_keys:
        return weighted_df
    aggregated_df = (
        weighted_df.filter(row_hash.isin(hot_keys))
        .groupBy(*columns)
        .agg(F.sum(OCCURRENCE_COUNT_COL).alias(OCCURRENCE_COUNT_COL))
    )
    return weighted_df.filter(~row_hash.isin(hot_keys)).unionByName(aggregated_df)


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions for up to ``count`` rows.

    Spark would size partitions by compressed bytes, but IDs take about 20 times as much space in memory.
    """
    if count <= KEYS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(count / KEYS_PER_TASK)), *keys)


def _compute_text_metrics(
    weighted_df: DataFrame,
    count: int,
    columns: Sequence[str],
    by: Sequence[str] = (),
    stats: PrecomputedStats = _NO_PRECOMPUTED_STATS,
) -> DataFrame:
    """Compute the ``_TEXT_COUNTS`` metrics per group, column and normalised value for an input of ``count`` rows.

    Raw values are counted first and then grouped by normalised value. The first shuffle would not reduce ID
    columns, so they skip it and are counted in the second.
    """

    def unpivot_non_null(names: Sequence[str]) -> DataFrame:
        return cells(weighted_df, names, [*by, OCCURRENCE_COUNT_COL]).filter(
            F.isnotnull("value")
        )

    precomputed_cols = [name for name in columns if name in stats.spelled]
    id_cols = [
        name
        for name in columns
        if name not in precomputed_cols and guess_id_column([name])
    ]
    remaining_df = unpivot_non_null(
        [name for name in columns if name not in id_cols + precomputed_cols]
    )
    counts_df = remaining_df.groupBy(*by, "column_name", "value").agg(
        F.sum(OCCURRENCE_COUNT_COL).alias(OCCURRENCE_COUNT_COL)
    )
    if precomputed_cols:
        precomputed_df = stats.spellings.filter(
            F.col("column_name").isin(precomputed_cols)
        )
        counts_df = counts_df.unionByName(
            precomputed_df.withColumnRenamed("row_count", OCCURRENCE_COUNT_COL)
        )
    raw_values_df = counts_df.unionByName(
        _preaggregate_frequent_rows(unpivot_non_null(id_cols), count * len(id_cols))
    )
    group_keys = [*by, "column_name", "folded"]
    partitioned_df = _repartition_by_row_count(
        raw_values_df.withColumn("folded", fold("value")),
        group_keys,
        count * len(columns),
    )
    variants_df = partitioned_df.groupBy(*group_keys, "value").agg(
        F.sum(OCCURRENCE_COUNT_COL).alias("cells")
    )
    metrics_df = variants_df.groupBy(*group_keys).agg(
        F.sum("cells").alias("filled"),
        total(F.when(strip("value") != F.col("value"), F.col("cells"))).alias("padded"),
        F.expr("if(count(*) > 1, count_if(cells = 1), 0) AS lone_variants"),
        F.count("*").alias("distinct_written"),
    )
    return metrics_df.selectExpr(
        "*", "padded + lone_variants AS inconsistent", "1 AS distinct_folded"
    )


def profile_text_inconsistency(df: DataFrame) -> DataFrame:
    """Count the ``padded`` cells and ``lone_variants`` of each text column; ``inconsistent`` is their sum.

    A lone variant is a raw value that occurs once and shares its normalised form with another raw value.
    """
    text_cols = Roles.detect(df.schema).texts
    text_metrics_df = _compute_text_metrics(
        df.withColumn(OCCURRENCE_COUNT_COL, F.lit(1)), df.count(), text_cols
    )
    return group_by_column_name(text_metrics_df, text_cols).agg(
        *[total(name).alias(name) for name in _TEXT_COUNTS]
    )


def _distinct_rows(
    df: DataFrame, count: int, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the occurrence count and null count (``_nulls``) of each distinct row.

    Input without occurrence counts is deduplicated on a 128-bit hash, without comparing the values themselves.
    """
    null_count = count_nulls_per_row(columns).alias("_nulls")
    if OCCURRENCE_COUNT_COL in df.columns:
        return df.select(*by, OCCURRENCE_COUNT_COL, null_count)
    hashes = [
        f"xxhash64({', '.join(f'xxhash64({seed}, {quoted(name)})' for name in columns)})"
        for seed in (1, 2)
    ]
    hashed_df = df.select(*by, null_count, *map(F.expr, hashes)).toDF(
        *by, "_nulls", "_hash1", "_hash2"
    )
    partitioned_df = _repartition_by_row_count(
        _preaggregate_frequent_rows(
            hashed_df.withColumn(OCCURRENCE_COUNT_COL, F.lit(1)), count
        ),
        hashed_df.columns,
        count,
    )
    return partitioned_df.groupBy(*hashed_df.columns).agg(
        F.sum(OCCURRENCE_COUNT_COL).alias(OCCURRENCE_COUNT_COL)
    )


def compute_quality_snapshot(
    df: DataFrame,
    by: Sequence[str] = (),
    rounded: bool = True,
    stats: PrecomputedStats = _NO_PRECOMPUTED_STATS,
) -> DataFrame:
    """Compute the quality metrics and ``score`` for the whole DataFrame, or for each ``by`` group.

    Full rows are never shuffled. ``df`` may be the output of ``deduplicate_with_counts``.
    """
    columns = [name for name in df.columns if name not in (*by, OCCURRENCE_COUNT_COL)]
    weighted_df = (
        df
        if OCCURRENCE_COUNT_COL in df.columns
        else df.withColumn(OCCURRENCE_COUNT_COL, F.lit(1))
    )
    count = df.count() if stats.size is None else stats.size
    text_metrics_df = _compute_text_metrics(
        weighted_df, count, Roles.detect(df.schema, exclude=by).texts, by, stats
    )
    row_metrics_df = (
        _compute_row_metrics(_distinct_rows(df, count, columns, by))
        if stats.totals is None
        else stats.totals
    )
    return _aggregate_quality_scores(
        row_metrics_df, text_metrics_df, by, F.lit(len(columns)), rounded
    )


def compute_cell_quality_snapshot(
    cells_df: DataFrame, row_key: Sequence[str], is_text: Column
) -> DataFrame:
    """Like ``compute_quality_snapshot``, but for tables in long format.

    ``cells_df`` has one ``value`` per source row and column ``index``, along with the row's occurrence count.
    The first column of ``row_key`` identifies the source table.
    """
    by = row_key[:1]
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "index", "value")).alias(f"_hash{seed}")
        for seed in (1, 2)
    ]
    count_aggs = F.count_if(F.isnull("value")).alias("_nulls"), F.count("*").cast(
        "int"
    ).alias("_width")
    rows_df = cells_df.groupBy(*row_key, OCCURRENCE_COUNT_COL).agg(*count_aggs, *hashes)
    distinct_df = rows_df.groupBy(*by, "_nulls", "_width", "_hash1", "_hash2").agg(
        F.sum(OCCURRENCE_COUNT_COL).alias(OCCURRENCE_COUNT_COL)
    )
    text_df = cells_df.filter(is_text).withColumnRenamed("value", "text")
    text_metrics_df = _compute_text_metrics(
        text_df, text_df.count(), ["text"], [*by, "index"]
    )
    return _aggregate_quality_scores(
        _compute_row_metrics(distinct_df),
        text_metrics_df,
        by,
        F.max("_width"),
        rounded=True,
    )


def _compute_row_metrics(distinct_df: DataFrame) -> DataFrame:
    return distinct_df.selectExpr(
        "*",
        f"{OCCURRENCE_COUNT_COL} AS row_count",
        f"{OCCURRENCE_COUNT_COL} * _nulls AS missing_cells",
        f"{OCCURRENCE_COUNT_COL} - 1 AS duplicate_rows",
    )


def _aggregate_quality_scores(
    row_metrics_df: DataFrame,
    text_metrics_df: DataFrame,
    by: Sequence[str],
    column_count: Column,
    rounded: bool,
) -> DataFrame:
    inconsistent_df = text_metrics_df.selectExpr(
        *by, "inconsistent AS inconsistent_text"
    )
    grouped = row_metrics_df.unionByName(
        inconsistent_df, allowMissingColumns=True
    ).groupBy(*by)

    row_count = F.greatest("row_count", F.lit(1))
    missing_pct = F.col("missing_cells") * 100.0 / (row_count * F.col("column_count"))
    missing_pct = F.round(missing_pct, 2) if rounded else missing_pct
    penalty = (
        F.col("duplicate_rows") * DUPLICATE_PENALTY
        + F.col("inconsistent_text") * INCONSISTENCY_PENALTY
    )
    score = F.greatest(
        100 - missing_pct * MISSING_PENALTY - penalty / row_count, F.lit(0.0)
    )
    return grouped.agg(
        *[total(name).alias(name) for name in _COUNTS],
        column_count.alias("column_count"),
    ).select(
        *by,
        "row_count",
        "column_count",
        "missing_cells",
        missing_pct.alias("missing_pct"),
        "duplicate_rows",
        "inconsistent_text",
        (F.round(score, 1) if rounded else score).alias("score"),
    )


def compare_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ungrouped quality snapshots, returning one row per metric."""

    def unpivot_metrics(snapshot_df: DataFrame, value_col: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{metric}', {position}, double({name})"
            for position, (metric, name) in enumerate(SUMMARY_METRICS.items(), start=1)
        )
        return snapshot_df.selectExpr(
            f"stack({len(SUMMARY_METRICS)}, {stack_args}) AS (metric, position, {value_col})"
        )

    return (
        unpivot_metrics(before_df, "before_value")
        .unionByName(unpivot_metrics(after_df, "after_value"), allowMissingColumns=True)
        .groupBy("metric", "position")
        .agg(
            F.max("before_value").alias("before_value"),
            F.max("after_value").alias("after_value"),
        )
    )
