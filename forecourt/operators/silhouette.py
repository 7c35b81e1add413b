"""Euclidean silhouette scores: how much closer a point is to its own group than to the nearest other group.

The score is (b - a) / max(a, b), where ``a`` is the mean distance to the rest of the point's group and ``b``
is the minimum mean distance to another group. Points in singleton groups score 0. MLlib's evaluator uses
squared distances, which gives different scores and can favour a different number of clusters.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from forecourt.operators.joins import Lookup
from forecourt.operators.points import (
    SQUARED_NORM,
    as_matrix,
    priority_threshold,
    squared_distances,
    weighted_sample,
    with_priority,
)
from forecourt.operators.reshape import cells

# For limits up to 1000, Spark applies the window group limit within each task, before the shuffle.
ANCHORS_PER_GROUP = 1000
GROUPS_PER_TILE = 64

# Points per side of a distance matrix tile: small enough to use all cores and to fit in a task's memory.
MIN_BLOCK_POINTS, MAX_BLOCK_POINTS = 1024, 32_768

_DISTANCE_BATCH_SIZE = 1 << 17
_MAX_TASKS = 100_000
_TILE_KEYS = ("tile_row", "tile_column")
_GROUP_KEYS = ("column_name", "value")


def _iter_distance_batches(
    points: np.ndarray, others: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the pairwise distance matrix between ``points`` and ``others`` in batches of rows."""
    step = max(1, _DISTANCE_BATCH_SIZE // len(others))
    return (
        np.sqrt(squared_distances(points[start : start + step], others))
        for start in range(0, len(points), step)
    )


def _choose_num_blocks(df: DataFrame, target_blocks: int) -> int:
    """Choose a block count: up to ``target_blocks`` for parallelism, or more if blocks would be too large."""
    num_points = df.count()
    return max(
        math.ceil(num_points / MAX_BLOCK_POINTS),
        min(num_points // MIN_BLOCK_POINTS + 1, target_blocks),
    )


class _BlockedTable(NamedTuple):
    """A DataFrame to hash-partition by its keys into a given number of blocks."""

    table: DataFrame
    keys: Sequence[str]
    blocks: int


def _apply_to_block_pairs(
    left: _BlockedTable,
    right: _BlockedTable,
    tile_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``tile_func`` to every tile, i.e. every pairing of a left block with a right block."""
    num_partitions = min(left.blocks * right.blocks, _MAX_TASKS)
    empty_table = to_arrow_schema(schema).empty_table()

    def group_by_tile(
        side: _BlockedTable, block_col: str, other_block_col: str, num_other_blocks: int
    ) -> GroupedData:
        blocked_df = side.table.withColumn(
            block_col, F.pmod(F.xxhash64(*side.keys), F.lit(side.blocks)).cast("int")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )
        return (
            replicated_df.toDF(*replicated_df.columns)
            .repartition(num_partitions, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    def apply_if_nonempty(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return (
            tile_func(left_block, right_block)
            if len(left_block) and len(right_block)
            else empty_table
        )

    tiles = group_by_tile(left, *_TILE_KEYS, right.blocks).cogroup(
        group_by_tile(right, *reversed(_TILE_KEYS), left.blocks)
    )
    return tiles.applyInArrow(apply_if_nonempty, schema)


def _silhouette(a: str, b: str) -> Column:
    return F.expr(
        f"if({b} IS NULL, NULL, coalesce(try_divide({b} - {a}, greatest({a}, {b})), 0D))"
    )


def _sample_anchors(members: DataFrame, num_features: int) -> tuple[DataFrame, int]:
    """Sample anchor points from each group and return them with the number of groups.

    Each anchor includes its group's exact ``size``, ``mean`` and mean squared ``norm``.
    """
    mean_sql = ", ".join(f"avg(point[{axis}])" for axis in range(num_features))
    moments = Lookup.of(
        members.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("size"),
            F.expr(f"array({mean_sql}) AS mean"),
            F.expr(f"avg({SQUARED_NORM}) AS norm"),
        )
    )
    min_priority = priority_threshold(F.col("size"), ANCHORS_PER_GROUP)
    candidates_df = moments.attach(members, _GROUP_KEYS, "inner").where(
        F.col("priority") >= min_priority
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("priority"))
    )
    return (
        candidates_df.withColumn("rank", rank).where(
            F.col("rank") <= ANCHORS_PER_GROUP
        ),
        moments.table.count(),
    )


def _estimate_mean_distances(points: np.ndarray, anchors: pa.Table) -> np.ndarray:
    """Estimate each point's mean distance to the group that ``anchors`` was sampled from.

    The exact mean squared distance is known from the group's moments. Scaling the estimate by the ratio of
    exact to sampled RMS distance cancels most of the sampling error.
    """
    sample, weights = weighted_sample(anchors, ANCHORS_PER_GROUP)
    normalised_weights = weights / weights.sum()
    estimate = np.concatenate(
        [
            distances @ normalised_weights
            for distances in _iter_distance_batches(points, sample)
        ]
    )
    if len(anchors) < ANCHORS_PER_GROUP:
        return estimate
    means = np.stack([anchors["mean"][0].as_py(), normalised_weights @ sample])
    norms = np.array(
        [anchors["norm"][0].as_py(), normalised_weights @ (sample**2).sum(axis=1)]
    )
    exact, sampled = (
        squared_distances(points, means) + np.maximum(norms - (means**2).sum(axis=1), 0)
    ).T
    return estimate * np.sqrt(
        np.divide(exact, sampled, out=np.ones_like(exact), where=sampled > 0)
    )


def mean_silhouettes(
    df: DataFrame,
    keys: Sequence[str],
    groupings: Sequence[str],
    num_features: int,
    seed: int,
) -> DataFrame:
    """Return the size (``members``) and estimated mean ``silhouette`` per ``grouping`` column and ``label``.

    Every point is scored against a fixed-size sample of anchors per group, so the cost is linear in the number of
    points. Scores are exact for groups smaller than ``ANCHORS_PER_GROUP``. The anchors stay distributed and each
    tile pairs one block of points with one block of groups, so the number of groups is unbounded. Labels must not
    be null; a grouping with a single label has a null silhouette.
    """
    df = df.select(*keys, "point", *[F.col(name).cast("string") for name in groupings])
    members_df = cells(
        with_priority(df, keys, seed),
        groupings,
        keep=["point", "importance", "priority"],
    )
    anchors_df, num_groups = _sample_anchors(members_df, num_features)

    def estimate_tile_distances(points: pa.Table, anchors: pa.Table) -> pa.Table:
        matrix, results = as_matrix(points), []
        for grouping in groupings:
            intra_dist = np.full(len(points), np.nan)
            inter_dist = np.full(len(points), np.nan)
            grouping_anchors = anchors.filter(pc.field("column_name") == grouping)
            for label in pc.unique(grouping_anchors["value"]):
                label_anchors = grouping_anchors.filter(
                    pc.equal(grouping_anchors["value"], label)
                )
                distances = _estimate_mean_distances(matrix, label_anchors)
                size = label_anchors["size"][0].as_py()
                is_member = pc.equal(points[grouping], label).to_numpy()
                intra_dist[is_member] = (
                    distances[is_member] * size / (size - 1) if size > 1 else np.nan
                )
                inter_dist[~is_member] = np.fmin(inter_dist, distances)[~is_member]
            columns = {
                "grouping": pa.repeat(grouping, len(points)),
                "label": points[grouping],
            }
            columns |= {
                "a": pa.array(intra_dist, from_pandas=True),
                "b": pa.array(inter_dist, from_pandas=True),
            }
            results.append(pa.table({name: points[name] for name in keys} | columns))
        return pa.concat_tables(results)

    fields = StructType.fromDDL("grouping string, label string, a double, b double")
    left = _BlockedTable(
        df,
        keys,
        _choose_num_blocks(df, df.sparkSession.sparkContext.defaultParallelism),
    )
    right = _BlockedTable(anchors_df, _GROUP_KEYS, num_groups // GROUPS_PER_TILE + 1)
    partial_df = _apply_to_block_pairs(
        left,
        right,
        estimate_tile_distances,
        StructType([*df.select(*keys).schema, *fields]),
    )
    per_point_df = partial_df.groupBy(*keys, "grouping", "label").agg(
        F.min("a").alias("a"), F.min("b").alias("b")
    )
    return per_point_df.groupBy("grouping", "label").agg(
        F.count("*").alias("members"), F.avg(_silhouette("a", "b")).alias("silhouette")
    )


def exact_silhouettes(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Compute each point's exact ``silhouette`` and ``nearest_group``; both are null if there is only one group.

    This needs all pairwise distances, so the cost is quadratic; beyond a few million points, use
    ``mean_silhouettes``. The distance matrix is hash-partitioned into equal tiles regardless of group skew.
    Each task reduces its tile to one sum per point and group, so point pairs are never materialised as rows.
    """
    points_df = df.select(*keys, label, "point")
    num_blocks = _choose_num_blocks(
        points_df,
        math.isqrt(4 * points_df.sparkSession.sparkContext.defaultParallelism),
    )

    def sum_tile_distances(points: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by(label)
        groups, sizes = pc.value_counts(others[label]).flatten()
        offsets = np.cumsum(sizes) - sizes.to_numpy()
        sums = [
            np.add.reduceat(batch, offsets, axis=1)
            for batch in _iter_distance_batches(as_matrix(points), as_matrix(others))
        ]
        point_idx, group_idx = np.divmod(
            np.arange(len(points) * len(groups)), len(groups)
        )
        return pa.table(
            {
                **{name: points[name].take(point_idx) for name in (*keys, label)},
                "other_group": groups.take(group_idx),
                "distance_sum": np.concatenate(sums).ravel(),
                "members": sizes.take(group_idx),
            }
        )

    schema = points_df.drop("point").schema.add("other_group", StringType())
    schema = schema.add("distance_sum", DoubleType()).add("members", LongType())
    per_group_df = (
        _apply_to_block_pairs(
            _BlockedTable(points_df, keys, num_blocks),
            _BlockedTable(points_df, keys, num_blocks),
            sum_tile_distances,
            schema,
        )
        .groupBy(*keys, label, "other_group")
        .agg(
            F.sum("distance_sum").alias("distance_sum"),
            F.sum("members").alias("members"),
        )
    )
    is_same_group = F.col("other_group") == F.col(label)
    # Round before comparing so that equidistant groups tie regardless of summation order.
    candidate = F.expr(
        "struct(round(distance_sum / members, 10), other_group, distance_sum / members AS b)"
    )
    per_point_df = per_group_df.groupBy(*keys, label).agg(
        F.max(
            F.when(is_same_group, F.expr("try_divide(distance_sum, members - 1)"))
        ).alias("a"),
        F.min(F.when(~is_same_group, candidate)).alias("rival"),
    )
    nearest_group = F.col("rival.other_group").alias("nearest_group")
    return per_point_df.select(
        *keys, label, nearest_group, _silhouette("a", "rival.b").alias("silhouette")
    )
