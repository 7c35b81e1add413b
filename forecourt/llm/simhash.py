"""SimHash fingerprints (Charikar, 2002) and exact Hamming distance search (Norouzi et al., 2012)."""

import numpy as np

from forecourt.llm.arrays import (
    distinct,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

FINGERPRINT_BITS = 64


class SimHasher:
    """Computes fingerprints for arbitrary spans of a weighted feature sequence using prefix sums."""

    def __init__(self, features: np.ndarray, weights: np.ndarray):
        bits = np.unpackbits(
            features.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        ).view(np.int8)
        self._votes = np.zeros((len(features) + 1, FINGERPRINT_BITS), np.int32)
        np.multiply(
            2 * bits - 1, weights.astype(np.int32)[:, None], out=self._votes[1:]
        )
        np.cumsum(self._votes, axis=0, out=self._votes)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each span's fingerprint, setting each bit by a weighted majority vote of its features."""
        return np.packbits(
            self._votes[ends] - self._votes[starts] > 0, bitorder="little"
        ).view(np.uint64)


class HammingIndex:
    """Finds every fingerprint within ``radius`` bits of a query using multi-index hashing.

    Fingerprints are split into blocks that are indexed separately. Two fingerprints within the radius differ in at
    most ``radius // blocks`` bits of some block, so probing those variants of each block gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        # Lookups perform best when a block has about as many possible values as there are fingerprints.
        self._block = np.dtype(np.uint16 if len(fingerprints) > 4096 else np.uint8)
        block_values = np.arange(256**self._block.itemsize)
        self._flips = block_values[
            np.bitwise_count(block_values) <= radius // (8 // self._block.itemsize)
        ]
        keys = self._keys(fingerprints)
        self._members = np.argsort(keys, axis=None) // keys.shape[1]
        self._offsets = lengths_to_offsets(
            np.bincount(keys.ravel(), minlength=keys.shape[1] * len(block_values))
        )
        # Expected number of index entries read per query.
        self.query_cost = (
            keys.shape[1]
            * len(self._flips)
            * (1 + len(fingerprints) // len(block_values))
        )

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(self._block).reshape(-1, 8 // self._block.itemsize)
        return blocks + np.arange(blocks.shape[1]) * 256**self._block.itemsize

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        probes = self._keys(queries)[:, :, None] ^ self._flips
        starts = self._offsets[probes]
        sizes = self._offsets[probes + 1] - starts
        query_idx = parent_indices(sizes.sum(axis=(1, 2)))
        candidates = self._members[concat_ranges(starts.ravel(), sizes.ravel())]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[candidates])
            <= self._radius
        )
        return np.divmod(
            distinct(
                query_idx[is_match] * len(self._fingerprints) + candidates[is_match]
            ),
            len(self._fingerprints),
        )
