"""Word shingle sets for documents, and the Jaccard similarity threshold used to compare them."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from forecourt.llm.words import Words, ngram_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in words and the minimum Jaccard similarity, in ``percent``, for two sets to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must lie between 1 and 100"
            )

    def holds(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets meets the threshold, given their overlap and the sum of their sizes."""
        return 100 * overlap >= self.percent * (size_sums - overlap)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[
            lengths_to_offsets(sizes)
        ]
    )


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes stored in one flat array, each sorted in ascending order."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build each text's shingle set, lowercasing A-Z. Short texts yield one shingle, or none without words."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        hashes, counts = words.hashes(), words.counts
        sizes = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
        text_idx = parent_indices(sizes)
        is_short = (counts > 0) & (counts < shingle_words)
        values = np.empty(len(text_idx), np.uint64)
        values[~is_short[text_idx]] = ngram_hashes(hashes, shingle_words)[
            words.windows(shingle_words)[0]
        ]
        positions = concat_ranges(
            np.ones_like(counts[is_short]), counts[is_short]
        ).astype(np.uint64)
        positional_hashes = mix64(
            hashes[concat_ranges(words.offsets[:-1][is_short], counts[is_short])]
            + positions * GOLDEN_RATIO_64
        )
        values[is_short[text_idx]] = mix64(
            _segment_sums(positional_hashes, counts[is_short])
        )
        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            values[start:end].sort()
        is_first = is_run_start(values, text_idx)
        return cls(
            values[is_first],
            sizes - np.bincount(text_idx[~is_first], minlength=len(sizes)),
        )

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two independent 64-bit hashes of each set."""
        return _segment_sums(self.values, self.sizes).view(np.int64), _segment_sums(
            mix64(self.values), self.sizes
        ).view(np.int64)

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        return ShingleSets(
            self.values[
                concat_ranges(
                    lengths_to_offsets(self.sizes)[indices], self.sizes[indices]
                )
            ],
            self.sizes[indices],
        )
