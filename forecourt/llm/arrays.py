"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd SplitMix64 constants: the generator's increment and the two multipliers of its finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each sequence's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from the previous one in any of ``keys``. The first is always True."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal ``keys``."""
    starts = np.flatnonzero(is_run_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def binary_search(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's index into them. Fast on low-cardinality input."""
    encoded = pa.array(values).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    order = np.argsort(dictionary)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return dictionary[order], ranks[encoded.indices.to_numpy()]


class RecentKeyCache:
    """Fixed-size, direct-mapped cache of hashed keys. Keys may be evicted, but there are no false positives."""

    def __init__(self, slots: int = 2**20):
        # Initialize each slot with a key that maps to a different slot, so unused slots never produce a hit.
        self._table = np.arange(1, slots + 1)

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert the keys and return a mask of those already cached by earlier calls."""
        slots = keys % len(self._table)
        is_cached = self._table[slots] == keys
        self._table[slots] = keys
        return is_cached


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one ``[start, end)`` span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def batch_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. A heavier element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list column with one list per sequence."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into its values and list lengths. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(
        zero_copy_only=False
    ), lists.value_lengths().fill_null(0).to_numpy().astype(int)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary column containing the raw bytes of each sequence."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode an Arrow binary column into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort by destination, the distinct destinations, and their group sizes."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    starts, sizes = find_runs(destinations[order])
    return order, destinations[order[starts]].astype(np.int64), sizes
