"""Exact substring deduplication across documents (based on Lee et al., 2022).

A *window* is a sequence of consecutive words in a document. A word is removed if it falls in a window that also occurs
in a document with a smaller ``doc_id``. Grouping every window would shuffle several times the corpus size, so:

1. A count-min sketch counts all windows, keyed by *minimiser*: the minimum hash of a window's half-length n-grams.
   Equal windows have equal keys, so nothing is undercounted; adjacent windows usually share a key, so about a dozen
   need only one update.
2. Only candidate duplicates are grouped, by a 128-bit hash of the full window, to find the earliest document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    RecentKeyCache,
    span_mask,
    binary_search,
    from_lists,
    mix64,
    parent_indices,
    concat_ranges,
    find_runs,
    to_binary,
    to_lists,
)
from forecourt.llm.count_min import CountMinConfig
from forecourt.llm.tables import select_id_and_text, materialize, prefilter_by_doc_id
from forecourt.llm.words import (
    Words,
    rebatch_by_text_size,
    ngram_hashes,
    text_batch_slices,
    utf8_bytes,
)
from forecourt.runtime import staging_scope

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def _window_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimiser of the window starting at each position."""
    ngram_size = (window_size + 1) // 2
    min_hashes = ngram_hashes(hashes, ngram_size)
    length = 1
    target_length = window_size - ngram_size + 1
    while length < target_length:
        step = min(length, target_length - length)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        length = length + step
    return min_hashes


def _find_window_runs(docs: DataFrame, window_size: int) -> DataFrame:
    """Find runs of consecutive windows that share a sketch ``key``. ``again`` flags keys the task saw repeated."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent_keys = RecentKeyCache()
        for batch in rebatch_by_text_size(batches):
            words = Words.between_spaces(batch["text"])
            positions, text_idx = words.windows(window_size)
            keys = _window_minimisers(words.hashes(), window_size)[positions]
            starts, sizes = find_runs(keys, text_idx)
            keys = mix64(keys[starts]).view(np.int64)
            _, inverse, counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx[starts]),
                    "first": (
                        positions[starts] - words.offsets[text_idx[starts]]
                    ).astype(np.int32),
                    "windows": sizes.astype(np.int32),
                    "key": keys,
                    "again": (counts[inverse] > 1) | recent_keys.add(keys),
                }
            )

    return docs.mapInArrow(
        scan_partition, "doc_id long, first int, windows int, key long, again boolean"
    )


def find_candidate_windows(
    docs: DataFrame, window_size: int, sketch: CountMinConfig
) -> DataFrame:
    """Return runs of possibly duplicated windows per ``doc_id``, as starts (``firsts``) and lengths (``windows``)."""
    with staging_scope(docs.sparkSession):
        runs = materialize(_find_window_runs(docs, window_size))
        # Keys repeated within a task skip the sketch lookup, which keeps hot keys from skewing a shard.
        candidates = runs.filter("again").unionByName(
            sketch.frequent(runs, runs.filter("NOT again"), 2)
        )
        candidates_by_doc = candidates.groupBy("doc_id").agg(
            F.collect_set(F.struct("first", "windows")).alias("found")
        )
        return materialize(
            candidates_by_doc.selectExpr(
                "doc_id", "found.first AS firsts", "found.windows"
            ),
            result=True,
        )


def _candidate_positions(
    words: Words, run_starts: pa.Array, run_lengths: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of every candidate window. Rows with the same id share their runs."""
    (starts, runs_per_text), (sizes, _) = from_lists(run_starts), from_lists(
        run_lengths
    )
    text_idx = parent_indices(runs_per_text)
    sizes = np.clip(words.counts[text_idx] - window_size + 1 - starts, 0, sizes)
    return concat_ranges(words.offsets[text_idx] + starts, sizes), np.repeat(
        text_idx, sizes
    )


def _find_first_occurrences(candidates: DataFrame, window_size: int) -> DataFrame:
    """Return, per ``doc_id``, the hashes (``owns``) of the candidate windows that occur in no earlier document."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.between_spaces(batch["text"])
            positions, text_idx = _candidate_positions(
                words, batch["firsts"], batch["windows"], window_size
            )
            hashes = words.hashes()
            hash_halves = [
                ngram_hashes(hashes, window_size, seed)[positions].view(np.int64)
                for seed in (0, 1)
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(text_idx), *hash_halves],
                ["doc_id", "hash", "check"],
            )

    window_hashes = candidates.mapInArrow(
        hash_windows, "doc_id long, hash long, check long"
    )
    first_occurrences = window_hashes.groupBy("hash", "check").agg(
        F.min("doc_id").alias("doc_id")
    )
    return first_occurrences.groupBy("doc_id").agg(F.collect_list("hash").alias("owns"))


def _remove_duplicate_windows(
    texts: pa.Array,
    run_starts: pa.Array,
    run_lengths: pa.Array,
    first_occurrences: pa.Array,
    window_size: int,
) -> pa.Array:
    """Remove each text's candidate windows, except those whose hashes are in its ``first_occurrences``."""
    words = Words.between_spaces(texts)
    positions, text_idx = _candidate_positions(
        words, run_starts, run_lengths, window_size
    )
    first_hashes, hashes_per_text = from_lists(first_occurrences)
    hashes = ngram_hashes(words.hashes(), window_size)[positions].view(np.int64)
    duplicate_starts = positions[
        binary_search(
            np.sort(first_hashes + parent_indices(hashes_per_text)), hashes + text_idx
        )
        < 0
    ]

    removed_words = np.flatnonzero(
        span_mask(len(words.starts), duplicate_starts, duplicate_starts + window_size)
    )
    removed_text_idx = np.searchsorted(words.offsets, removed_words, "right") - 1
    starts, sizes = find_runs(
        removed_words - np.arange(len(removed_words)), removed_text_idx
    )
    text_idx = removed_text_idx[starts]
    first_words = removed_words[starts]
    span_starts = first_words - words.offsets[text_idx]
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + sizes], ["start", "end"]
    )

    data, byte_offsets = utf8_bytes(texts)
    byte_starts = words.starts[first_words]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(data))[first_words + sizes],
            byte_offsets[text_idx + 1],
        )
        - byte_starts
    )
    remaining_lengths = np.diff(byte_offsets) - np.bincount(
        text_idx, byte_lengths, len(texts)
    ).astype(int)
    remaining_texts = to_binary(
        np.delete(data, concat_ranges(byte_starts, byte_lengths)), remaining_lengths
    ).view(pa.string())
    columns = {
        "text": pc.if_else(texts.is_valid(), remaining_texts, None),
        "n_words": words.counts,
        "n_removed": np.bincount(removed_text_idx, minlength=len(texts)),
        "spans": to_lists(spans, np.bincount(text_idx, minlength=len(texts))),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = 50,
    output_col: str = "kept",
    sketch: CountMinConfig = CountMinConfig(),
) -> DataFrame:
    """Add a struct column ``output_col`` with the deduplicated ``text``, ``n_words``, ``n_removed`` and ``spans``.

    Words are split on ASCII whitespace and compared exactly. Spans are zero-based, end-exclusive word ranges.
    Duplicates are detected on the original input, and passages repeated only within one document are kept.
    Whitespace in the remaining text is preserved. Null text stays null and has no words. Rows with the same id are
    not deduplicated against each other, and rows with a null id are neither modified nor counted as a first
    occurrence. An existing ``output_col`` column is replaced.
    """
    if window_size < 1:
        raise ValueError("A window must hold at least one word")
    texts = select_id_and_text(docs).dropna()
    with staging_scope(docs.sparkSession):
        candidates = find_candidate_windows(texts, window_size, sketch)
        first_occurrences = _find_first_occurrences(
            prefilter_by_doc_id(texts, candidates).join(candidates, "doc_id"),
            window_size,
        )
        resolved_candidates = materialize(
            candidates.join(first_occurrences, "doc_id", "left"), result=True
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def deduplicate(
        text: pa.Array,
        run_starts: pa.Array,
        run_lengths: pa.Array,
        first_hashes: pa.Array,
    ) -> pa.Array:
        parts = [
            _remove_duplicate_windows(
                text[rows],
                run_starts[rows],
                run_lengths[rows],
                first_hashes[rows],
                window_size,
            )
            for rows in text_batch_slices(text)
        ]
        return pa.concat_arrays(parts)

    nested_docs = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name) for name in docs.drop(output_col).columns
    ]
    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    result = deduplicate.asNondeterministic()(
        F.col("row.text").cast("string"), "firsts", "windows", "owns"
    ).alias(output_col)
    return nested_docs.join(resolved_candidates, "doc_id", "left").select(
        *passthrough_cols, result
    )
