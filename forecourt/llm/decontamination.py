"""Detect exact and near-duplicate copies of benchmark items inside documents.

For each item size, a sliding window of that size scans every text. Each window's SimHash is looked up in an index of
item fingerprints, and candidates within the Hamming radius are verified by exact weighted Jaccard similarity over
shingles. Windows with too few benchmark shingles to reach the threshold are pruned before fingerprinting.

Words are lowercased alphanumeric runs, so matching ignores punctuation and formatting. Shingles are weighted by the
total length of their words, which down-weights short, common words. Documents are never shuffled.

In scripts without spaces, each character is a word. An item shorter than the shingle width is treated as a single
shingle of its own length, so it matches only where all of its words appear consecutively.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    span_mask,
    distinct,
    binary_search,
    is_run_start,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    find_runs,
)
from forecourt.llm.simhash import FINGERPRINT_BITS, HammingIndex, SimHasher
from forecourt.llm.tables import select_id_and_text, materialize
from forecourt.llm.words import Words, rebatch_by_text_size, ngram_hashes
from forecourt.runtime import broadcast

_MAX_WORD_LENGTH = 16
_ELEMENTS_PER_BATCH = 2**18
_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, similarity double, first_word long, n_words long"


@dataclass(frozen=True)
class ContaminationConfig:
    """Shingle width and thresholds for matching a window to a benchmark item.

    A verbatim copy has the same fingerprint as the item and is always found. At a similarity of 0.8, fingerprints
    differ in 10 of 64 bits on average, and in at most 15 bits for about 97% of windows.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 15


def _weights(words: Words, positions: np.ndarray, width: int) -> np.ndarray:
    return np.minimum(
        words.lengths[positions[:, None] + np.arange(width)], _MAX_WORD_LENGTH
    ).sum(axis=1)


class BenchmarkIndex:
    """Benchmark shingles and one Hamming index per item size. Every item must have at least one shingle."""

    def __init__(self, items: pa.Table, rule: ContaminationConfig):
        words = Words.in_any_script(items["text"].combine_chunks())
        positions, item_idx = words.windows(rule.shingle_words)
        self._rule = rule
        self._item_ids = items["item_id"].combine_chunks()
        self._shingles = ngram_hashes(words.hashes(), rule.shingle_words)[positions]
        self._weights = _weights(words, positions, rule.shingle_words).astype(np.int32)
        self._sizes = np.bincount(item_idx, minlength=len(items))
        self._offsets = lengths_to_offsets(self._sizes)
        self._known = distinct(self._shingles)
        # Prefilter on the leading hash bits to reject nearly all non-benchmark shingles with a single lookup.
        self._shift = FINGERPRINT_BITS - min(len(self._known).bit_length() + 6, 25)
        self._maybe_known = np.zeros(1 << FINGERPRINT_BITS - self._shift, bool)
        self._maybe_known[self._known >> self._shift] = True

        fingerprints = np.zeros(len(items), np.uint64)
        for chunk in batch_slices(self._sizes, _ELEMENTS_PER_BATCH):
            span = slice(self._offsets[chunk.start], self._offsets[chunk.stop])
            bounds = lengths_to_offsets(self._sizes[chunk])
            hasher = SimHasher(self._shingles[span], self._weights[span])
            fingerprints[chunk] = hasher.fingerprints(bounds[:-1], bounds[1:])
        items_by_size = {
            size: np.flatnonzero(self._sizes == size)
            for size in distinct(self._sizes).tolist()
        }
        self._by_size = {
            size: (idx, HammingIndex(fingerprints[idx], rule.radius))
            for size, idx in items_by_size.items()
        }

    def matches(
        self, docs: pa.RecordBatch, words: Words, hashes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the best matching window per (document, item) pair, given the documents' words and word hashes."""
        width = self._rule.shingle_words
        positions, doc_idx = words.windows(width)
        shingles = ngram_hashes(hashes, width)[positions]
        hits = np.flatnonzero(self._maybe_known[shingles >> self._shift])
        hits = hits[binary_search(self._known, shingles[hits]) >= 0]
        if not len(hits):
            return
        max_size = max(self._by_size)
        near_hit = span_mask(
            len(positions),
            np.maximum(hits - max_size + 1, 0),
            np.minimum(hits + max_size, len(positions)),
        )
        positions = positions[near_hit]
        doc_idx = doc_idx[near_hit]
        shingles = shingles[near_hit]
        runs = find_runs(positions - np.arange(len(positions)), doc_idx)
        verified = list(
            self._verified(shingles, _weights(words, positions, width), *runs)
        )
        if not verified:
            return
        start, end, item_idx, similarity = map(
            np.concatenate, zip(*verified, strict=True)
        )
        order = np.lexsort((start, -similarity, item_idx, doc_idx[start]))
        best = order[is_run_start(doc_idx[start][order], item_idx[order])]
        row_idx = doc_idx[start[best]]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(row_idx),
                "text_hash": docs["text_hash"].take(row_idx),
                "item_id": self._item_ids.take(item_idx[best]),
                "similarity": similarity[best],
                "first_word": positions[start[best]] - words.offsets[row_idx],
                "n_words": end[best] - start[best] + width - 1,
            }
        )

    def _verified(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        run_starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator:
        """Yield (start, end, item index, similarity) arrays for matching windows in the given runs of shingles."""
        hasher = SimHasher(shingles, weights)
        cum_total = lengths_to_offsets(weights)
        cum_known = lengths_to_offsets(
            weights * (binary_search(self._known, shingles) >= 0)
        )
        for size, (items, index) in self._by_size.items():
            # Treat a text shorter than the item as a single window.
            window_counts = np.maximum(lengths - size + 1, 1)
            starts = concat_ranges(run_starts, window_counts)
            ends = starts + np.repeat(np.minimum(lengths, size), window_counts)
            is_candidate = (cum_known[ends] - cum_known[starts]) / (
                cum_total[ends] - cum_total[starts]
            ) >= self._rule.similarity
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            for chunk in batch_slices(
                np.full(len(starts), index.query_cost + size), _ELEMENTS_PER_BATCH
            ):
                window_idx, neighbor_idx = index.within_radius(
                    hasher.fingerprints(starts[chunk], ends[chunk])
                )
                start = starts[chunk][window_idx]
                end = ends[chunk][window_idx]
                item_idx = items[neighbor_idx]
                for pairs in batch_slices(self._sizes[item_idx], _ELEMENTS_PER_BATCH):
                    similarity = self._similarity(
                        shingles, weights, start[pairs], end[pairs], item_idx[pairs]
                    )
                    is_match = similarity >= self._rule.similarity
                    yield start[pairs][is_match], end[pairs][is_match], item_idx[pairs][
                        is_match
                    ], similarity[is_match]

    def _similarity(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the weighted Jaccard similarity of each (window, item) pair."""
        window_pos = concat_ranges(start, end - start)
        item_pos = concat_ranges(self._offsets[item_idx], self._sizes[item_idx])
        pair_idx = np.concatenate(
            [parent_indices(end - start), parent_indices(self._sizes[item_idx])]
        )
        pair_shingles = np.concatenate([shingles[window_pos], self._shingles[item_pos]])
        signed_weights = np.concatenate([weights[window_pos], -self._weights[item_pos]])
        order = np.lexsort((pair_shingles, pair_idx))
        group_starts, _ = find_runs(pair_idx[order], pair_shingles[order])
        unmatched_weight = np.bincount(
            pair_idx[order][group_starts],
            np.abs(np.add.reduceat(signed_weights[order], group_starts)),
        )
        total_weight = np.bincount(pair_idx, np.abs(signed_weights))
        return (total_weight - unmatched_weight) / (total_weight + unmatched_weight)


def _build_indexes(items: pa.Table, rule: ContaminationConfig) -> list[BenchmarkIndex]:
    """Build one index per shingle width for a benchmark block. Items below the configured width use their length."""
    widths = np.minimum(
        Words.in_any_script(items["text"].combine_chunks()).counts, rule.shingle_words
    )
    distinct_widths = distinct(widths[widths > 0]).tolist()
    return [
        BenchmarkIndex(
            items.filter(widths == width), replace(rule, shingle_words=width)
        )
        for width in distinct_widths
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return one row per document and benchmark item found in it.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``similarity``, ``first_word`` and ``n_words``.

    The benchmark (``item_id``, ``text``) is sized and broadcast in blocks of about ``block_bytes``, and the documents
    are scanned once per block. Items are deduplicated by text, keeping the smallest ID. Items with fewer words than a
    shingle only match verbatim. Null texts and texts with no words never match.
    """
    valid_items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    items = valid_items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    n_blocks = max(
        -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes), 1
    )
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))

    def find_block_matches(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        indexes = broadcast(docs.sparkSession, _build_indexes(block_items, rule))

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                words = Words.in_any_script(batch["text"])
                hashes = words.hashes()
                for index in indexes.value:
                    yield from index.matches(batch, words, hashes)

        return materialize(texts.mapInArrow(scan_partition, _MATCH_SCHEMA).distinct())

    return reduce(DataFrame.unionByName, map(find_block_matches, range(n_blocks)))


def _document_join_condition(docs: DataFrame, matches: DataFrame) -> Column:
    same_text = F.xxhash64(docs["text"].cast("string")) == matches["text_hash"]
    return docs["doc_id"].cast("long").eqNullSafe(matches["doc_id"]) & same_text


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the highest ``similarity`` for each row of ``docs``.

    Each row is evaluated on its own text, even if its ID is duplicated or null.
    """
    stats = matches.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("items"), F.max("similarity").alias("best")
    )
    doc_keys = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash")
    )
    join_condition = doc_keys["doc_id"].eqNullSafe(stats["doc_id"]) & (
        doc_keys["text_hash"] == stats["text_hash"]
    )
    return doc_keys.join(stats, join_condition, "left").select(
        doc_keys["doc_id"],
        F.isnotnull("items").alias("contaminated"),
        F.coalesce("items", F.lit(0)).alias("n_items"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def without_leaks(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` found no benchmark item."""
    return docs.join(matches, _document_join_condition(docs, matches), "left_anti")
