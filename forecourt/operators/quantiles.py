"""Exact column quantiles, computed without sorting or shuffling the values.

Spark's exact ``percentile`` collects all of a column's values in a single task. Instead, each pass here builds
a histogram with a few thousand buckets, and the next pass refines only the bucket that contains the target
rank. Two passes are usually enough, and each additional pass narrows the search by a factor of 4096.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.names import column

BUCKETS = 4096

# Bounds are unknown on the first pass, so it uses a log scale that covers all doubles in under 23,000 buckets.
_BUCKETS_PER_LOG = 16

_PROBE_SCHEMA = "struct<span: int, bucket: double, value: double>"


class _ValueRange(NamedTuple):
    """An inclusive range of column values from ``low`` to ``high``."""

    name: str
    low: float = -math.inf
    high: float = math.inf

    def bucket(self, value: Column) -> Column:
        """Return a bucket index that is non-decreasing in ``value`` and differs for ``low`` and ``high``."""
        width = self.high - self.low
        if math.isinf(width):
            return F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG)
        return F.rint((value - self.low) / width * BUCKETS)


def _compute_histograms(
    df: DataFrame, spans: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[_ValueRange, int]]]:
    """Compute each range's histogram in a single pass, as sorted (subrange, count) pairs for non-empty buckets."""
    bucket_exprs = []
    for index, span in enumerate(spans):
        value = column(span.name).cast("double")
        bucket_exprs.append(
            F.when(
                value.between(span.low, span.high),
                F.struct(F.lit(index), span.bucket(value), value),
            )
        )
    typed_exprs = [expr.cast(_PROBE_SCHEMA) for expr in bucket_exprs]
    in_range_df = df.select(F.inline(F.array(*typed_exprs))).filter("span IS NOT NULL")
    buckets_df = in_range_df.groupBy("span", "bucket").agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = {span: [] for span in spans}
    for index, _, low, high, count in sorted(buckets_df.collect()):
        histograms[spans[index]].append(
            (spans[index]._replace(low=low, high=high), count)
        )
    return histograms


def _find_bucket_for_rank(
    histogram: list[tuple[_ValueRange, int]], rank: int
) -> tuple[_ValueRange, int]:
    """Return the bucket that contains the 0-based ``rank``, and the rank within that bucket."""
    for span, count in histogram:
        if rank < count:
            return span, rank
        rank -= count
    raise RuntimeError("The table changed between two passes; store it first")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles per column, ignoring nulls and NaN. Empty columns are omitted."""
    histograms = (
        _compute_histograms(df, [_ValueRange(name) for name in columns])
        if columns
        else {}
    )
    positions = {
        span.name: [
            probability * (sum(count for _, count in histogram) - 1)
            for probability in probabilities
        ]
        for span, histogram in histograms.items()
        if histogram
    }
    target_ranks = {
        (name, round_fn(pos))
        for name in positions
        for pos in positions[name]
        for round_fn in (math.floor, math.ceil)
    }
    pending, values = {
        (name, rank): (_ValueRange(name), rank) for name, rank in target_ranks
    }, {}
    while pending:
        narrowed = {
            key: _find_bucket_for_rank(histograms[span], rank)
            for key, (span, rank) in pending.items()
        }
        values |= {
            key: span.low
            for key, (span, _) in narrowed.items()
            if span.low == span.high
        }
        pending = {key: search for key, search in narrowed.items() if key not in values}
        if pending:
            histograms = _compute_histograms(
                df, sorted({span for span, _ in pending.values()})
            )

    def interpolate(name: str, pos: float) -> float:
        low = values[name, math.floor(pos)]
        high = values[name, math.ceil(pos)]
        fraction = pos % 1
        return low if low == high else low * (1 - fraction) + high * fraction

    return {
        name: [interpolate(name, pos) for pos in positions[name]] for name in positions
    }


def fine_histograms(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, list[tuple[np.ndarray, ...]]]:
    """Return the row count and, for each column, arrays of bucket minimums, maximums and counts in bucket order.

    Values share a bucket only if they do so on both the linear and log scales, which preserves resolution for both
    extreme outliers and narrow ranges. All values are counted, using at most about 27,000 buckets per column.
    """
    min_max_aggs = [
        F.array(F.min(column(name)), F.max(column(name))) for name in columns
    ]
    row_count, *bounds = df.agg(F.count("*"), *min_max_aggs).first()
    if not row_count or not columns:
        return row_count, []
    bucket_exprs = []
    for index, (name, (low, high)) in enumerate(zip(columns, bounds, strict=True)):
        value = column(name).cast("double")
        linear_bucket = _ValueRange(name, low, high).bucket(value) if low < high else 0
        bucket_exprs.append(
            F.struct(
                F.lit(index), _ValueRange(name).bucket(value) + linear_bucket, value
            ).cast(_PROBE_SCHEMA)
        )
    grouped = df.select(F.inline(F.array(*bucket_exprs))).groupBy("span", "bucket")
    bucket_stats = (
        grouped.agg(F.min("value"), F.max("value"), F.count("*"))
        .toArrow()
        .sort_by("bucket")
    )
    histograms = [
        bucket_stats.filter(pc.field("span") == index).columns[2:]
        for index in range(len(columns))
    ]
    return row_count, [
        tuple(values.to_numpy() for values in histogram) for histogram in histograms
    ]
