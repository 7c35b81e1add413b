"""Executor-side random forest routines: tree traversal and aggregation of split statistics.

Nodes use binary heap indexing: the root is 1, and node n has children 2n and 2n + 1. Rows that
satisfy a node's split condition go to the right child, 2n + 1.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_STATS_SCHEMA = """tree int, node int,
    feature array<int>, bin array<int>, level array<string>, weight array<double>, total array<double>"""

_DRAW_BITS = 16


class Split(NamedTuple):
    """A split on the feature at index ``feature``: ``bin >= cut`` if numeric, ``value == cut`` if categorical."""

    feature: int
    cut: int | str | None
    gain: float


@dataclass
class Tree:
    """A regression tree, stored as the split, sample weight and weighted target sum of each node."""

    salt: int
    sums: dict[int, tuple[float, float]] = field(default_factory=dict)
    splits: dict[int, Split] = field(default_factory=dict)

    def divide(self, node: int, split: Split, weight: float, total: float) -> None:
        """Split a leaf node; ``weight`` and ``total`` are the statistics of its right child."""
        node_weight, node_total = self.sums[node]
        self.splits[node] = split
        self.sums |= {
            2 * node: (node_weight - weight, node_total - total),
            2 * node + 1: (weight, total),
        }

    def sums_by_node(self, num_nodes: int) -> np.ndarray:
        """Return the weights and target sums as two arrays indexed by node, with zeros for missing nodes."""
        node_stats = np.zeros((num_nodes, 2))
        node_stats[list(self.sums)] = list(self.sums.values())
        return node_stats.T


def split_gain(weight, total, node_weight, node_total):
    """Compute the reduction in squared error from splitting a node. Accepts arrays or Spark columns."""
    residual_sum = total - weight * (node_total / node_weight)
    return residual_sum * residual_sum * node_weight / (weight * (node_weight - weight))


def _downcast_codes(codes: np.ndarray | pa.Array) -> pa.Array:
    """Downcast the codes to the smallest integer type that fits them."""
    codes = np.asarray(codes)
    return pa.array(codes.astype(np.min_scalar_type(codes.max(initial=0))))


def encode(
    features: Sequence[pa.Array], bin_edges: Sequence[Sequence[float]]
) -> list[pa.Array]:
    """Bin the numeric features, which must come first, and dictionary-encode the categorical features."""
    numeric = features[: len(bin_edges)]
    categorical = features[len(bin_edges) :]
    bins = [
        np.searchsorted(edges, np.asarray(values))
        for edges, values in zip(bin_edges, numeric, strict=True)
    ]
    dict_arrays = [
        pc.dictionary_encode(values, null_encoding="encode") for values in categorical
    ]
    downcast = [
        pa.DictionaryArray.from_arrays(_downcast_codes(arr.indices), arr.dictionary)
        for arr in dict_arrays
    ]
    return [*map(_downcast_codes, bins), *downcast]


def concat_encoded(parts: Sequence[pa.Array]) -> pa.Array:
    """Concatenate non-empty, separately encoded chunks of one feature, unifying their dictionaries if needed."""
    if not pa.types.is_dictionary(parts[0].type):
        return pa.array(np.concatenate(parts))
    merged = pc.dictionary_encode(
        pa.chunked_array([part.dictionary for part in parts]), null_encoding="encode"
    )
    codes = [
        _downcast_codes(chunk.indices).take(part.indices)
        for chunk, part in zip(merged.chunks, parts, strict=True)
    ]
    return pa.DictionaryArray.from_arrays(
        np.concatenate(codes), merged.chunks[-1].dictionary
    )


class Rows:
    """A batch of encoded rows, with each feature stored as an array of small integer codes."""

    def __init__(self, encoded: Sequence[pa.Array]):
        self.count = len(encoded[0])
        self.levels = {
            feature: values.dictionary
            for feature, values in enumerate(encoded)
            if pa.types.is_dictionary(values.type)
        }
        codes = [np.asarray(getattr(values, "indices", values)) for values in encoded]
        self.widths = [int(arr.max()) + 1 for arr in codes]
        self.codes = [
            arr.astype(np.min_scalar_type(width))
            for arr, width in zip(codes, self.widths, strict=True)
        ]
        self._code_of = {
            (feature, level): code
            for feature, levels in self.levels.items()
            for code, level in enumerate(levels.to_pylist())
        }

    def _passes(self, split: Split) -> np.ndarray:
        codes = self.codes[split.feature]
        if split.feature in self.levels:
            return codes == self._code_of.get(
                (split.feature, split.cut), self.widths[split.feature]
            )
        return codes >= split.cut

    def leaves(self, tree: Tree) -> np.ndarray:
        """Return the leaf node ID for each row."""
        node_ids = np.ones(self.count, np.min_scalar_type(max(tree.sums)))
        for parent, split in sorted(tree.splits.items()):
            node_ids += (node_ids == parent).view(np.uint8) * (
                node_ids + self._passes(split).view(np.uint8)
            )
        return node_ids


class Block(NamedTuple):
    """Training rows with their targets and the row hashes used for bootstrap sampling."""

    rows: Rows
    target: np.ndarray
    hashes: np.ndarray


def mean_prediction(rows: Rows, trees: Sequence[Tree]) -> np.ndarray:
    """Average the trees' predictions for each row, where a tree predicts the mean target of the row's leaf."""
    prediction_sum = np.zeros(rows.count)
    for tree in trees:
        weights, totals = tree.sums_by_node(max(tree.sums) + 1)
        prediction_sum += (totals / np.maximum(weights, 1)).take(rows.leaves(tree))
    return prediction_sum / len(trees)


def bootstrap_weights(
    row_hashes: np.ndarray, trees: Iterable[Tree]
) -> Iterator[np.ndarray]:
    """Yield, for each tree, the number of times each row appears in its bootstrap sample.

    The counts are Poisson(1) draws derived from the row hash and the tree's salt. They are deterministic
    across passes and retries, so they do not need to be stored.
    """
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(8)]
    )
    counts = np.searchsorted(
        poisson_cdf, (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    ).astype(np.uint8)
    for tree in trees:
        draws = row_hashes.view(np.uint64) * np.uint64(tree.salt)
        draws >>= np.uint64(64 - _DRAW_BITS)
        yield counts.take(draws.view(np.int64))


def _bundle_features(widths: Sequence[int], max_bins: int) -> list[list[int]]:
    """Group features into bundles with at most ``max_bins`` code combinations each.

    One pass over the rows builds a bundle's joint histogram, which is then marginalised for each feature.
    """
    bundles = []
    for feature in sorted(range(len(widths)), key=widths.__getitem__, reverse=True):
        eligible = [
            bundle
            for bundle in bundles
            if math.prod(widths[i] for i in bundle) * widths[feature] <= max_bins
        ]
        if eligible:
            eligible[0].append(feature)
        else:
            bundles.append([feature])
    return bundles


def _iter_histograms(
    block: Block, trees: Mapping[int, Tree], num_nodes: int
) -> Iterator[tuple[Tree, int, np.ndarray]]:
    """Yield (tree, feature index, histogram), with weights and target sums binned by code and active node."""
    rows, bundles = block.rows, []
    for features in _bundle_features(rows.widths, rows.count // (8 * num_nodes)):
        shape = [rows.widths[feature] for feature in features]
        bundles.append(
            (
                features,
                shape,
                np.ravel_multi_index([rows.codes[i] for i in features], shape)
                * num_nodes,
            )
        )

    for tree, sample_counts in zip(
        trees.values(), bootstrap_weights(block.hashes, trees.values()), strict=True
    ):
        leaves = rows.leaves(tree)
        active_rows = np.flatnonzero((sample_counts > 0) & (leaves >= num_nodes))
        node_idx = leaves.take(active_rows) - np.intp(num_nodes)
        weights = sample_counts.take(active_rows).astype(float)
        row_stats = weights, weights * block.target.take(active_rows)
        for features, shape, offsets in bundles:
            flat_idx = offsets.take(active_rows)
            flat_idx += node_idx
            histogram = np.stack(
                [
                    np.bincount(flat_idx, stat, math.prod(shape) * num_nodes)
                    for stat in row_stats
                ]
            )
            histogram = histogram.reshape(2, *shape, num_nodes)
            for feature in features:
                other_axes = tuple(
                    axis for axis, other in enumerate(features, 1) if other != feature
                )
                yield tree, feature, (
                    histogram.sum(axis=other_axes) if other_axes else histogram
                )


def _candidate_split_mask(
    weight: np.ndarray,
    total: np.ndarray,
    node_weight: np.ndarray,
    node_total: np.ndarray,
) -> np.ndarray:
    """Return a mask of the entries in an entity-by-node histogram that could be a node's best split.

    Rows are sorted by entity, so only the first and last entities can span other blocks. Statistics for
    the rest are complete, so only the best of them at each node needs to be shuffled.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.where(
            (weight > 0) & (weight < node_weight),
            split_gain(weight, total, node_weight, node_total),
            -1,
        )
    gains[[0, -1]] = -1
    mask = np.zeros(weight.shape, bool)
    mask[[0, -1]] = True
    mask[gains.argmax(axis=0), np.arange(weight.shape[1])] = True
    return mask


def tally(block: Block, trees: Mapping[int, Tree], depth: int) -> pa.RecordBatch:
    """Compute split statistics, with one row per tree and node at ``depth``.

    Each row lists the sample weight and target sum by feature and bin or level. The last feature is
    the entity, and the input rows must be sorted by it.
    """
    rows, num_nodes = block.rows, 2**depth
    entries = []
    for tree, feature, histogram in _iter_histograms(block, trees, num_nodes):
        mask = histogram[0] > 0
        if feature == len(rows.codes) - 1:
            mask &= _candidate_split_mask(
                *histogram, *tree.sums_by_node(2 * num_nodes)[:, num_nodes:]
            )
        flat_idx = np.flatnonzero(mask)
        entries.append(
            (
                np.full(len(flat_idx), feature, np.int32),
                flat_idx,
                *histogram.reshape(2, -1).take(flat_idx, axis=1),
            )
        )

    feature, flat_idx, weight, total = map(np.concatenate, zip(*entries, strict=True))
    tree = np.repeat(
        np.arange(len(entries)) // len(rows.codes), [len(entry[0]) for entry in entries]
    )
    code, node_idx = np.divmod(flat_idx, num_nodes)
    order = np.argsort(tree * num_nodes + node_idx, kind="stable")
    group_ids, starts = np.unique(
        (tree * num_nodes + node_idx)[order], return_index=True
    )
    dictionaries = [
        rows.levels.get(i, pa.nulls(width, pa.string()))
        for i, width in enumerate(rows.widths)
    ]
    level = pa.concat_arrays(dictionaries).take(
        np.cumsum([0, *map(len, dictionaries)])[feature] + code
    )
    bins = np.where(np.isin(feature, list(rows.levels)), 0, code).astype(np.int32)
    flat_cols = {
        "feature": feature,
        "bin": bins,
        "level": level,
        "weight": weight,
        "total": total,
    }
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    key_cols = {
        "tree": np.array(list(trees), np.int32)[group_ids // num_nodes],
        "node": (group_ids % num_nodes + num_nodes).astype(np.int32),
    }
    list_cols = {
        name: pa.ListArray.from_arrays(offsets, values.take(order))
        for name, values in flat_cols.items()
    }
    return pa.record_batch(key_cols | list_cols)


def merge_split_stats(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Sum the split statistics from multiple blocks into one row per tree and node."""
    if len(batches) < 2:
        return batches
    combined = pa.concat_batches(batches)
    names, (tree, node, *list_cols) = combined.schema.names, combined.columns
    parent_idx = pc.list_parent_indices(list_cols[0])
    exploded = pa.table(
        [
            tree.take(parent_idx),
            node.take(parent_idx),
            *[col.flatten() for col in list_cols],
        ],
        names,
    )
    summed = exploded.group_by(names[:-2], use_threads=False).aggregate(
        [("weight", "sum"), ("total", "sum")]
    )
    per_node = summed.rename_columns(names).group_by(
        ["tree", "node"], use_threads=False
    )
    return (
        per_node.aggregate([(name, "list") for name in names[2:]])
        .rename_columns(names)
        .to_batches()
    )
