"""Random forest regressor that evaluates every numeric feature and category level at each split.

MLlib's random forest stores each row as a dense one-hot vector and scans every indicator at each
node, so its cost scales with rows times dealers. Each row has only one dealer, so this implementation
updates one histogram bin per input column instead. All trees are trained together, one level per
Spark job: tasks compute partial split statistics, a shuffle aggregates them, and SQL selects the
best split for each node.
"""

import io
import json
import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.encoding import ModelInputs, levels
from forecourt.operators.missing import MISSING_TEXT
from forecourt.operators.quantiles import fine_histograms
from forecourt.operators.trees import (
    SPLIT_STATS_SCHEMA,
    Block,
    Rows,
    Split,
    Tree,
    merge_split_stats,
    bootstrap_weights,
    concat_encoded,
    encode,
    mean_prediction,
    split_gain,
    tally,
)
from forecourt.runtime import checkpoint, create_local_df
from forecourt.sources.outputs import OutputFolder

# Split statistics are pre-aggregated per task, so larger tasks shuffle less data.
MIN_TASK_ROWS, MAX_TASK_ROWS = 100_000, 1_000_000

# Limit the rows and trees processed at a time to bound memory usage per task.
BLOCK_ROWS = 2**17
TREES_AT_ONCE = 10


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters: tree count, maximum depth, bins per numeric feature and seed."""

    trees: int = 200
    max_depth: int = 6
    bins: int = 64
    seed: int = 42


def _bin_edges(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray, max_bins: int
) -> list[float]:
    """Return candidate split thresholds for a numeric feature, at midpoints between its fine histogram buckets.

    Spacing is an equal blend of quantile and equal-width binning, to cover both dense ranges and long tails.
    """
    midpoints = (highs[:-1] + lows[1:]) / 2
    if len(counts) > max_bins:
        blended_cdf = (
            np.cumsum(counts[:-1]) / counts.sum()
            + (midpoints - lows[0]) / (highs[-1] - lows[0])
        ) / 2
        indices = np.searchsorted(blended_cdf, np.arange(1, max_bins) / max_bins)
        midpoints = midpoints[np.unique(np.minimum(indices, len(midpoints) - 1))]
    return midpoints.tolist()


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at block boundaries, every ``size`` rows, and yield (block index, chunk) pairs."""
    offset = 0
    for batch in batches:
        while len(batch):
            chunk = batch.slice(0, size - offset % size)
            yield offset // size, chunk
            batch = batch.slice(len(chunk))
            offset = offset + len(chunk)


def _serialize_block(
    chunks: Iterable[pa.RecordBatch], edges: list[list[float]]
) -> bytes:
    """Serialize chunks into one Arrow IPC block, encoding each on arrival to retain only its distinct strings."""
    encoded_chunks = []
    for chunk in chunks:
        *features, target, hashes = chunk.columns
        # Copy the target and hashes, since referencing the originals would keep the whole batch in memory.
        encoded_chunks.append(
            (
                *encode(features, edges),
                pa.concat_arrays([target]),
                pa.concat_arrays([hashes]),
            )
        )
    *features, target, hashes = zip(*encoded_chunks, strict=True)
    columns = [
        *map(concat_encoded, features),
        pa.concat_arrays(target),
        pa.concat_arrays(hashes),
    ]
    block = pa.record_batch(columns, chunk.schema.names)
    buffer = io.BytesIO()
    with pa.ipc.new_stream(buffer, block.schema) as writer:
        writer.write_batch(block)
    return buffer.getvalue()


def _blocks(
    df: DataFrame, count: int, inputs: ModelInputs, edges: list[list[float]]
) -> DataFrame:
    """Sort rows by entity, encode them and checkpoint them as Arrow blocks so later passes skip conversion.

    Partitions are evenly sized and split into blocks as rows stream in, so an entity may span multiple partitions
    or blocks. If there are too few partitions to use all cores, each is replicated once per tree ``shard``.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, indexed_chunks in groupby(
            _split_batches(batches, BLOCK_ROWS), key=itemgetter(0)
        ):
            yield pa.record_batch(
                {
                    "block": [
                        _serialize_block((chunk for _, chunk in indexed_chunks), edges)
                    ]
                }
            )

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(count / MAX_TASK_ROWS),
        min(num_cores, math.ceil(count / MIN_TASK_ROWS)),
    )
    sorted_df = df.repartitionByRange(
        num_tasks, inputs.entity, "_hash"
    ).sortWithinPartitions(inputs.entity)
    num_shards = max(1, num_cores // num_tasks)
    blocks = sorted_df.mapInArrow(serialize_partition, "block binary").selectExpr(
        "block",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"{num_shards} AS shards",
    )
    partition_id = F.spark_partition_id() * num_shards + F.col("shard")
    sharded_blocks = blocks.withColumn("slot", partition_id).repartitionById(
        num_tasks * num_shards, "slot"
    )
    return checkpoint(sharded_blocks if num_shards > 1 else blocks)


def _deserialize_blocks(
    batch: pa.RecordBatch, trees: Mapping[int, Tree]
) -> Iterator[tuple[Block, dict[int, Tree]]]:
    """Yield each deserialized block with the trees assigned to its shard, keyed by tree ID."""
    shard_assignments = zip(
        batch["shard"].to_pylist(), batch["shards"].to_pylist(), strict=True
    )
    for payload, (shard, num_shards) in zip(
        batch["block"], shard_assignments, strict=True
    ):
        if shard_trees := {
            tree_id: tree
            for tree_id, tree in trees.items()
            if tree_id % num_shards == shard
        }:
            *features, target, hashes = (
                pa.ipc.open_stream(payload.as_buffer()).read_next_batch().columns
            )
            yield Block(
                Rows(features), target.to_numpy(), hashes.to_numpy()
            ), shard_trees


def _init_trees(blocks: DataFrame, settings: ForestSettings) -> list[Tree]:
    """Create root-only trees holding the total weight and target sum of their bootstrap samples."""
    salts = np.random.default_rng(settings.seed).integers(
        2**64, size=settings.trees, dtype=np.uint64
    )
    trees = [Tree(int(salt) | 1) for salt in salts]

    def compute_root_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shard in _deserialize_blocks(batch, dict(enumerate(trees))):
                sample_weights = bootstrap_weights(block.hashes, shard.values())
                weights, totals = np.array(
                    [(w.sum(), w @ block.target) for w in sample_weights]
                ).T
                yield pa.record_batch(
                    {"tree": list(shard), "weight": weights, "total": totals}
                )

    partial_stats = blocks.mapInArrow(
        compute_root_stats, "tree bigint, weight double, total double"
    )
    root_stats = sorted(partial_stats.groupBy("tree").sum("weight", "total").collect())
    return [
        Tree(trees[tree_id].salt, {1: (weight, total)})
        for tree_id, weight, total in root_stats
        if weight
    ]


def _find_best_splits(blocks: DataFrame, trees: list[Tree], depth: int) -> DataFrame:
    """Find the split that most reduces squared error for each node at ``depth``, breaking ties by feature order."""

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_group in batched(enumerate(trees), TREES_AT_ONCE):
                yield from merge_split_stats(
                    [
                        tally(block, shard, depth)
                        for block, shard in _deserialize_blocks(batch, dict(tree_group))
                    ]
                )

    # This is the only shuffle per level: all downstream operations work within a single tree and node.
    partial_stats = blocks.mapInArrow(
        compute_partial_stats, SPLIT_STATS_SCHEMA
    ).repartition("tree", "node")
    bins = partial_stats.select(
        "tree",
        "node",
        F.inline(F.arrays_zip("feature", "level", "bin", "weight", "total")),
    )
    bins = bins.groupBy("tree", "node", "feature", "level", "bin")
    # Each category level is a single-row window partition, so the same cumulative sum covers the rows
    # matching the split condition for both numeric and categorical features.
    window = Window.partitionBy("tree", "node", "feature", "level").orderBy(
        F.desc("bin")
    )
    splits = bins.agg(
        *[F.sum(F.sum(name)).over(window).alias(name) for name in ("weight", "total")]
    )

    # At most 2 ** depth rows per tree, regardless of data size.
    node_stats = [
        (i, node, *tree.sums[node])
        for i, tree in enumerate(trees)
        for node in tree.sums
        if node >= 2**depth
    ]
    nodes = create_local_df(
        blocks.sparkSession,
        node_stats,
        "tree int, node int, node_weight double, node_total double",
    )
    gain = split_gain(*map(F.col, ("weight", "total", "node_weight", "node_total")))
    scored_df = (
        splits.join(F.broadcast(nodes), ["tree", "node"])
        .filter("weight < node_weight")
        .withColumn("gain", gain)
    )
    best_split = F.expr(
        "min(struct(-gain AS loss, feature, bin, level, gain, weight, total)) AS best"
    )
    return (
        scored_df.groupBy("tree", "node")
        .agg(best_split)
        .filter("best.gain > 0")
        .select("tree", "node", "best.*")
    )


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest and the bin edges used by its numeric splits."""

    name: ClassVar[str] = "Random Forest"

    inputs: ModelInputs
    edges: list[list[float]]
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        inputs: ModelInputs,
        settings: ForestSettings | None = None,
    ) -> "ForestModel":
        """Fit the forest on all training rows. Results are deterministic for a seed, regardless of partitioning."""
        settings = settings or ForestSettings()
        df = train_df.select(
            *[F.col(name).cast("double") for name in inputs.numbers],
            *inputs.texts,
            F.col(inputs.target).cast("double"),
            F.xxhash64(
                F.lit(settings.seed), inputs.key, *inputs.columns, inputs.target
            ).alias("_hash"),
        )
        row_count, histograms = fine_histograms(df, inputs.numbers)
        if not row_count:
            raise ValueError("There are no rows to train on")
        edges = [_bin_edges(*histogram, settings.bins) for histogram in histograms]
        blocks = _blocks(df, row_count, inputs, edges)
        trees = _init_trees(blocks, settings)
        for depth in range(settings.max_depth):
            best_splits = _find_best_splits(blocks, trees, depth).collect()
            if not best_splits:
                break
            for row in best_splits:
                split_value = row.bin if row.feature < len(edges) else row.level
                trees[row.tree].divide(
                    row.node,
                    Split(row.feature, split_value, row.gain),
                    row.weight,
                    row.total,
                )
        return cls(inputs, edges, trees)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Unseen categories never match a categorical split condition."""
        edges, trees = self.edges, self.trees

        @F.arrow_udf("double")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(mean_prediction(Rows(encode(columns, edges)), trees))

        return df.withColumn("predicted", predict_batch(*self.inputs.columns))

    def importances(self, train_df: DataFrame) -> DataFrame:
        """Return the importance of each ``feature`` as its share of the total reduction in squared error.

        One-hot features are named like ``region_North``. Levels in ``train_df`` that no tree uses are also included.
        """
        gains = {(name, None): 0.0 for name in self.inputs.numbers}
        for tree in self.trees:
            for _, split in sorted(tree.splits.items()):
                feature = self.inputs.columns[split.feature], (
                    None if split.feature < len(self.edges) else split.cut
                )
                gains[feature] = gains.get(feature, 0.0) + split.gain
        total_gain = sum(gains.values()) or 1.0
        scores = [(*feature, gain / total_gain) for feature, gain in gains.items()]
        scores_df = create_local_df(
            train_df.sparkSession,
            scores,
            "column_name string, value string, importance double",
        )
        indicator = F.concat_ws(
            "_", "column_name", F.coalesce("value", F.lit(MISSING_TEXT))
        )
        feature = F.when(
            F.col("column_name").isin(*self.inputs.numbers), F.col("column_name")
        ).otherwise(indicator)
        all_features = scores_df.union(
            levels(train_df, self.inputs.texts).withColumn("importance", F.lit(0.0))
        )
        return all_features.groupBy(feature.alias("feature")).agg(
            F.sum("importance").alias("importance")
        )

    def save(self, out: OutputFolder) -> None:
        """Write the model to ``model.json``."""
        out.text("model.json", json.dumps({"name": self.name, **asdict(self)}))

    @classmethod
    def restore(cls, model_dict: dict) -> "ForestModel":
        """Restore a saved model from the parsed contents of its ``model.json``."""
        trees = [
            Tree(
                tree["salt"],
                {int(node): tuple(sums) for node, sums in tree["sums"].items()},
                {int(node): Split(*split) for node, split in tree["splits"].items()},
            )
            for tree in model_dict["trees"]
        ]
        return cls(
            ModelInputs.from_json(model_dict["inputs"]), model_dict["edges"], trees
        )
