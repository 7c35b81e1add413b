"""Convert texts to trigrams of word codes, and serialize them into compact packets for language model shards.

Tokens are ASCII-lowercased words followed by a *boundary* token, which also precedes each text. A *common* word's
code is its frequency rank. Any other word's code is its hash, so a full vocabulary table is never needed.

A *hot* pair, such as "of the", ends so many trigrams that they would skew a single shard. These trigrams are salted
by their first word to spread them across all shards, and the pair's exact count is stored with the common words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import total
from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_search,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    dictionary_encode,
    find_runs,
)
from forecourt.llm.files import ArrayWriter, memory_map_arrays
from forecourt.llm.tables import materialize
from forecourt.llm.words import Words, rebatch_by_text_size
from forecourt.runtime import broadcast, create_local_df, staging_scope
from forecourt.sources.task_files import create_file

BOUNDARY = 0
FIRST_RARE_CODE = 1 << 62

# Row order of a trigram array. This is also the order of the words along a trie path.
TRIGRAM_COLUMNS = ("previous", "predicted", "earlier")
PREVIOUS, PREDICTED, EARLIER = range(3)

_MAGIC = b"LMWORDS1"
_CODE_BITS = 24
_RARE_SENTINEL = 2**_CODE_BITS - 1

# The sampling interval is chosen so that a pair at the hot threshold is sampled about this many times.
_SAMPLES_PER_HOT_PAIR = 32
_NO_WORD = -1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, Words]:
    words = Words.between_spaces(pc.ascii_lower(texts))
    return (words.hashes() >> 2).view(np.int64) | FIRST_RARE_CODE, words


def _pair_keys(previous: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.minimum(previous, _RARE_SENTINEL) << _CODE_BITS | np.minimum(
        predicted, _RARE_SENTINEL
    )


@dataclass(frozen=True)
class CommonWords:
    """Lookup table of common words: sorted ``hashes``, their ``codes``, and ``counts`` indexed by code.

    ``totals`` holds the total and distinct training token counts. ``hot_pairs`` holds the sorted keys of the hot
    pairs, and ``hot_counts`` their occurrence counts.
    """

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    hot_pairs: np.ndarray
    hot_counts: np.ndarray

    @classmethod
    def load(cls, path: str) -> "CommonWords":
        """Memory-map a file written by ``save``."""
        return cls(**memory_map_arrays(path, _MAGIC))

    def save(self, path: str) -> None:
        """Write the arrays to a file."""
        with create_file(path) as stream:
            ArrayWriter(stream, _MAGIC).finish(
                {field.name: getattr(self, field.name) for field in fields(self)}
            )

    def codes_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the code for each word hash."""
        codes = hashes.copy()
        indices = binary_search(self.hashes, hashes)
        codes[indices >= 0] = self.codes[indices[indices >= 0]]
        return codes

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one trigram per token, and its text index. A text's first token has only the boundary as context."""
        hashes, words = _hash_words(texts)
        unique_hashes, indices = dictionary_encode(hashes)
        predicted = np.insert(
            self.codes_of(unique_hashes)[indices], words.offsets[1:], BOUNDARY
        )
        previous = np.roll(predicted, 1)
        earlier = np.where(previous == BOUNDARY, BOUNDARY, np.roll(previous, 1))
        return np.stack([previous, predicted, earlier]), parent_indices(
            words.counts + 1
        )

    def counts_of(
        self, codes: np.ndarray, rare_counts: np.ndarray | float
    ) -> np.ndarray:
        """Return the count of each common word, falling back to ``rare_counts`` for rare words."""
        return np.where(
            codes < FIRST_RARE_CODE, self.counts.take(codes, mode="clip"), rare_counts
        )

    def pair_counts_of(
        self, previous: np.ndarray, predicted: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        """Return the count of each hot pair, falling back to ``default`` for other pairs."""
        counts = np.full(len(previous), default)
        indices = binary_search(self.hot_pairs, _pair_keys(previous, predicted))
        counts[indices >= 0] = self.hot_counts[indices[indices >= 0]]
        return counts

    def is_hot(self, trigrams: np.ndarray) -> np.ndarray:
        """Return a mask of the trigrams that end in a hot pair."""
        return (
            binary_search(
                self.hot_pairs, _pair_keys(trigrams[PREVIOUS], trigrams[PREDICTED])
            )
            >= 0
        )

    def shards_of(self, trigrams: np.ndarray, num_shards: int) -> np.ndarray:
        """Return each trigram's shard, keyed on its middle word if rare, all three words if hot, else the last two."""
        previous, predicted, earlier = trigrams.view(np.uint64)
        keys = previous * GOLDEN_RATIO_64 + predicted * (previous < FIRST_RARE_CODE)
        is_hot = self.is_hot(trigrams)
        keys[is_hot] += mix64(earlier[is_hot])
        return (mix64(keys) >> 32) * num_shards >> 32

    def probabilities(
        self, codes: np.ndarray, rare_counts: np.ndarray | int
    ) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing, using ``rare_counts`` for rare words."""
        return (self.counts_of(codes, rare_counts) + 1) / (self.totals.sum() + 1)


def _sample_pairs(
    hashes: np.ndarray, words: Words, seeds: np.ndarray, interval: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the pair ending at every ``interval``-th token of each text, starting at an offset set by its seed."""
    tokens = np.insert(hashes, words.offsets[1:], BOUNDARY)
    offsets = seeds % interval
    sample_counts = (words.counts - offsets) // interval + 1
    starts = lengths_to_offsets(words.counts + 1)[:-1] + offsets
    indices = np.repeat(starts, sample_counts) + interval * concat_ranges(
        np.zeros_like(sample_counts), sample_counts
    )
    return tokens[indices - 1], tokens[indices]


def count_common_words(
    docs: DataFrame, min_frequency: float, hot_threshold: int
) -> CommonWords:
    """Count all words and keep those whose relative frequency is at least ``min_frequency``.

    At most ``1 / min_frequency`` words qualify. The same pass samples pairs, marking them hot if they are estimated
    to reach ``min_frequency`` and occur at least ``hot_threshold`` times. The estimate only affects how trigrams
    are partitioned; ``count_hot_trigrams`` computes the exact counts.
    """
    if min_frequency * _RARE_SENTINEL <= 1:
        raise ValueError(f"At most {_RARE_SENTINEL - 1} words can be common")
    interval = max(hot_threshold // _SAMPLES_PER_HOT_PAIR, 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, words = _hash_words(batch["text"])
            first, second = _sample_pairs(
                hashes, words, batch["seed"].to_numpy(), interval
            )
            yield pa.record_batch(
                [first, second, np.full(len(first), interval)], ["hash", "next", "n"]
            )
            hashes = np.sort(np.append(hashes, np.full(len(batch), BOUNDARY)))
            starts, counts = find_runs(hashes)
            yield pa.record_batch(
                [hashes[starts], np.full(len(starts), _NO_WORD), counts],
                ["hash", "next", "n"],
            )

    seeded_df = docs.select(
        "text", F.xxhash64("doc_id", F.octet_length("text")).alias("seed")
    )
    counts_df = seeded_df.mapInArrow(
        count_partition, "hash long, next long, n long"
    ).groupBy("hash", "next")
    with staging_scope(docs.sparkSession):
        counts_df = materialize(counts_df.agg(F.sum("n").alias("n")))
        words_df = counts_df.filter(F.col("next") == _NO_WORD)
        pairs_df = counts_df.filter(F.col("next") != _NO_WORD)
        is_boundary = F.col("hash") == BOUNDARY
        num_tokens, vocab_size, num_boundaries = words_df.agg(
            total("n"), F.count("*"), total(F.when(is_boundary, F.col("n")))
        ).first()
        common_table = (
            words_df.filter(~is_boundary & (F.col("n") >= min_frequency * num_tokens))
            .toArrow()
            .sort_by("hash")
        )
        hot_table = pairs_df.filter(
            F.col("n") >= max(hot_threshold, min_frequency * num_tokens)
        ).toArrow()
    counts = common_table["n"].to_numpy()
    empty = np.empty(0, int)
    order = np.argsort(-counts, kind="stable")
    codes = np.argsort(order).astype(np.int32) + 1
    totals = np.array([num_tokens, vocab_size])
    common = CommonWords(
        common_table["hash"].to_numpy(),
        codes,
        np.append(num_boundaries, counts[order]),
        totals,
        empty,
        empty,
    )
    previous, predicted = (
        common.codes_of(hot_table[name].to_numpy()) for name in ("hash", "next")
    )
    hot_pairs = np.sort(
        _pair_keys(previous, predicted)[
            np.maximum(previous, predicted) < FIRST_RARE_CODE
        ]
    )
    return replace(common, hot_pairs=hot_pairs)


def count_trigrams(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate trigrams and return them with their counts."""
    previous, predicted, earlier = trigrams.view(np.uint64)
    # Sorting on a composite key of the three words groups duplicates and helps the packets compress.
    trigrams = trigrams.take(
        np.argsort(
            previous << 42
            | predicted << 44 >> 22
            | mix64(earlier * GOLDEN_RATIO_64) >> 42
        ),
        axis=1,
    )
    starts, counts = find_runs(*trigrams)
    return trigrams.take(starts, axis=1), counts


def count_hot_trigrams(
    texts: DataFrame, common: CommonWords
) -> tuple[DataFrame, CommonWords]:
    """Return materialized counts ``n`` of trigrams ending in a hot pair, and ``common`` updated with per-pair totals.

    Counts are pre-aggregated, so even a trigram that occurs in every text is sent to its shard only once.
    """
    spark = texts.sparkSession
    schema = ", ".join(f"{name} long" for name in (*TRIGRAM_COLUMNS, "n"))
    if not len(common.hot_pairs):
        return create_local_df(spark, [], schema), common
    common_broadcast = broadcast(spark, common)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            trigrams, _ = common_broadcast.value.trigrams(batch["text"])
            trigrams, counts = count_trigrams(
                trigrams.compress(common_broadcast.value.is_hot(trigrams), axis=1)
            )
            yield pa.record_batch([*trigrams, counts], [*TRIGRAM_COLUMNS, "n"])

    counts_df = materialize(
        texts.mapInArrow(count_partition, schema)
        .groupBy(*TRIGRAM_COLUMNS)
        .agg(F.sum("n").alias("n"))
    )
    key = F.shiftleft("previous", _CODE_BITS).bitwiseOR(F.col("predicted")).alias("key")
    pairs = counts_df.groupBy(key).agg(F.sum("n").alias("n")).toArrow().sort_by("key")
    return counts_df, replace(
        common, hot_pairs=pairs["key"].to_numpy(), hot_counts=pairs["n"].to_numpy()
    )


def encode_trigrams(
    trigrams: np.ndarray, sizes: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode each consecutive chunk of trigrams as compressed byte planes of its codes, plus its rare-word hashes."""
    is_rare = trigrams >= FIRST_RARE_CODE
    compressor = zstandard.ZstdCompressor(level=1)
    clipped_codes = np.minimum(trigrams, _RARE_SENTINEL).astype(np.uint32)
    planes = [(clipped_codes >> shift).astype(np.uint8) for shift in (0, 8, 16)]
    codes, hashes = [], []
    for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
        codes.append(
            [compressor.compress(plane[:, start:end].tobytes()) for plane in planes]
        )
        hashes.append(trigrams[:, start:end][is_rare[:, start:end]].tobytes())
    return pa.array(codes, pa.list_(pa.binary())), pa.array(hashes, pa.binary())


def decode_trigrams(packets: pa.Table) -> np.ndarray:
    """Decode the ``codes`` and ``hashes`` columns produced by ``encode_trigrams`` into trigrams, preserving order."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.empty((3, 0), np.int64)]
    for codes, hashes in zip(
        packets["codes"].to_pylist(), packets["hashes"].to_pylist(), strict=True
    ):
        low, middle, high = (
            np.frombuffer(decompressor.decompress(plane), np.uint8).astype(int)
            for plane in codes
        )
        word_codes = low | middle << 8 | high << 16
        word_codes[word_codes == _RARE_SENTINEL] = np.frombuffer(hashes, np.int64)
        chunks.append(word_codes.reshape(3, -1))
    return np.concatenate(chunks, axis=1)
