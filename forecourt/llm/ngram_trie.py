"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017), stored in one memory-mapped file and searched in place.

Level ``k`` stores the sorted, distinct paths of ``k + 1`` words in these arrays:

- ``pointers``: the offset of the first child of each node in the parent level, an ascending sequence;
- ``labels``: each node's last word, plus a per-context *base* that makes the whole level monotonic. A child is
  found by one successor search for ``base + word``;
- any named node values, each quantised to one byte.

Words are non-negative 64-bit codes, mapped to 1-based ids by the file's sorted vocabulary. Small codes are dense
and large codes are sparse, so they are stored in separate sequences.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.llm import elias_fano
from forecourt.llm.arrays import is_run_start, lengths_to_offsets, dictionary_encode
from forecourt.llm.elias_fano import EliasFano

_QUANTISATION_BINS = 256
_FIRST_LARGE_CODE = 2**32


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into equal-width bins, returning a one-byte code per value and the mean of each bin."""
    low, high = (values.min(), values.max()) if len(values) else (0, 0)
    codes = (
        (values - low) * ((_QUANTISATION_BINS - 1) / (high - low or 1)) + 0.5
    ).astype(np.uint8)
    return codes, np.bincount(codes, values, _QUANTISATION_BINS) / np.maximum(
        np.bincount(codes, minlength=_QUANTISATION_BINS), 1
    )


@dataclass(frozen=True)
class TrieLevel:
    """One trie level during construction: each node's parent index, vocabulary index and count."""

    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def count_paths(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[TrieLevel]]:
    """Aggregate path counts and return the vocabulary and trie levels. ``paths`` has one row of word codes per level."""
    vocabulary, word_indices = dictionary_encode(paths.ravel())
    levels, nodes = [], np.zeros(len(counts), int)
    for words in word_indices.reshape(paths.shape):
        keys, nodes = np.unique(nodes << 32 | words, return_inverse=True)
        totals = np.bincount(nodes, counts, len(keys)).astype(int)
        levels.append(
            TrieLevel((keys >> 32).astype(np.int32), keys.astype(np.int32), totals)
        )
    return vocabulary, levels


def _split_small_and_large_codes(codes: np.ndarray) -> list[np.ndarray]:
    return np.split(codes, [np.searchsorted(codes, _FIRST_LARGE_CODE)])


def build_trie_arrays(
    vocabulary: np.ndarray,
    levels: Sequence[TrieLevel],
    values: Sequence[Mapping[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Build the arrays stored in a trie file. ``values`` holds the named node values for each level."""
    small_codes, large_codes = map(
        elias_fano.encode, _split_small_and_large_codes(vocabulary)
    )
    arrays = {"small_codes": small_codes, "large_codes": large_codes}
    num_contexts = 1
    for depth, (level, level_values) in enumerate(zip(levels, values, strict=True)):
        gaps = np.where(
            is_run_start(level.parents),
            level.words + 1,
            np.diff(level.words, prepend=0),
        )
        # The leading 0 is the first context's base; every other context uses the label before its first child.
        arrays[f"labels{depth}"] = elias_fano.encode(lengths_to_offsets(gaps))
        arrays[f"pointers{depth}"] = elias_fano.encode(
            lengths_to_offsets(np.bincount(level.parents, minlength=num_contexts))
        )
        for name, raw_values in level_values.items():
            arrays[f"{name}{depth}"], arrays[f"{name}{depth}_means"] = quantise(
                raw_values
            )
        num_contexts = len(level.words)
    return arrays


class NgramTrie:
    """Read-only n-gram lookups over the arrays of a trie file."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays

    def walk(self, paths: np.ndarray) -> list[np.ndarray]:
        """Return each path's node at every level, or -1 if missing. ``paths`` has one row of word codes per level."""
        codes, code_indices = dictionary_encode(paths.ravel())
        level_nodes = [np.zeros(paths.shape[1], int)]
        for depth, word_ids in enumerate(
            self._numbers(codes)[code_indices].reshape(paths.shape)
        ):
            active = np.flatnonzero((level_nodes[-1] >= 0) & (word_ids > 0))
            keys, inverse = np.unique(
                level_nodes[-1][active] << 32 | word_ids[active], return_inverse=True
            )
            level_nodes.append(np.full(paths.shape[1], -1))
            level_nodes[-1][active] = self._children(
                depth, keys >> 32, keys & 0xFFFFFFFF
            )[inverse]
        return level_nodes[1:]

    def _numbers(self, codes: np.ndarray) -> np.ndarray:
        """Map ascending word codes to the file's 1-based word ids, or 0 if out of vocabulary."""
        word_ids, first_id = [], 1
        for name, query_codes in zip(
            ("small_codes", "large_codes"),
            _split_small_and_large_codes(codes),
            strict=True,
        ):
            stored_codes = EliasFano(self._arrays[name])
            positions, is_known = stored_codes.successor(query_codes)
            word_ids.append((first_id + positions) * is_known)
            first_id += stored_codes.count
        return np.concatenate(word_ids)

    def _children(
        self, depth: int, contexts: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        labels, pointers = (
            EliasFano(self._arrays[f"{name}{depth}"]) for name in ("labels", "pointers")
        )
        is_new_context = is_run_start(contexts)
        unique_contexts = contexts[is_new_context]
        context_idx = np.cumsum(is_new_context) - 1
        positions, is_equal = labels.successor(
            labels[pointers[unique_contexts]][context_idx] + word_ids
        )
        return np.where(
            is_equal & (positions <= pointers[unique_contexts + 1][context_idx]),
            positions - 1,
            -1,
        )

    def values(
        self, name: str, depth: int, nodes: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        """Return the dequantised value ``name`` for nodes at level ``depth``, or ``default`` for missing nodes."""
        values = np.full(len(nodes), default, float)
        values[nodes >= 0] = self._arrays[f"{name}{depth}_means"][
            self._arrays[f"{name}{depth}"][nodes[nodes >= 0]]
        ]
        return values
