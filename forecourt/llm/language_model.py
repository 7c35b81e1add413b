"""An unpruned trigram language model over a full corpus, stored in sharded Elias-Fano tries.

Each order is smoothed towards the next lower order by a Dirichlet prior of strength ``s`` (MacKay and Peto, 1995):

    P(w | v)    = (c(v w)   + s P(w))     / (c(v)   + s)
    P(w | u v)  = (c(u v w) + s P(w | v)) / (c(u v) + s)  =  backoff(u v) * (P(w | v) + c(u v w) / s)

The weight ``backoff(u v) = s / (c(u v) + s)`` is applied one token early, when the bigram ``u v`` is looked up anyway
(as in Heafield et al., 2012). Each token therefore needs only its own trigram's shard, and a text's score is a sum
over shards. Trigrams are shuffled to the shards; the model is never shuffled, and a task holds one shard at a time.

``P(w)`` is proportional to ``c(w) + 1`` for every word. A rare word's count is stored only in the shard of the trigrams
that have it as their middle word, so that factor is applied one token late, and stored probabilities are divided by it.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import elias_fano, files
from forecourt.llm.arrays import (
    group_by_destination,
    from_binary,
    mix64,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    find_runs,
    to_binary,
)
from forecourt.llm.files import ArrayWriter, memory_map_arrays
from forecourt.llm.ngram_trie import NgramTrie, count_paths, build_trie_arrays
from forecourt.llm.tables import select_id_and_text
from forecourt.llm.trigrams import (
    BOUNDARY,
    FIRST_RARE_CODE,
    PREDICTED,
    PREVIOUS,
    TRIGRAM_COLUMNS,
    CommonWords,
    count_common_words,
    count_hot_trigrams,
    count_trigrams,
    encode_trigrams,
    decode_trigrams,
)
from forecourt.llm.words import rebatch_by_text_size
from forecourt.runtime import create_local_df, staging_scope
from forecourt.sources import filesystem
from forecourt.sources.task_files import create_file

_MAGIC = b"EFTRIE02"
_WORDS, _SETTINGS = "common.words", "model.json"
_PACKET_SCHEMA = "shard long, codes array<binary>, hashes binary"
_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_PARTIAL_SUM_DTYPE = np.dtype(
    [("doc_id", "i8"), ("lacks_id", "?"), *_SUM_COLUMN_TYPES.items()]
)
_SHARD_WORD_COUNT_DTYPE = np.dtype([("word", "i8"), ("shard", "i4"), ("n", "i8")])
_WORD_COUNT_DTYPE = np.dtype([("word", "i8"), ("n", "i8")])

# Each scoring task handles several shards, so it can pre-aggregate per-document sums before the shuffle.
_SHARDS_PER_TASK = 8
_TOKENS_PER_BATCH = 2**18
_DOCUMENTS_PER_BUCKET = 2048

# A bigram is a hot key if its trigrams would fill this fraction of a shard.
_HOT_SHARE_OF_SHARD = 0.25


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:08d}.trie"


def _log_backoff_weights(
    bigram_counts: np.ndarray, predicted: np.ndarray, strength: float
) -> np.ndarray:
    """Return each bigram's log10 backoff weight for the next token, or 0 if the bigram ends a text."""
    return np.log10(strength / (bigram_counts * (predicted != BOUNDARY) + strength))


def _build_shard_arrays(
    trigrams: np.ndarray,
    counts: np.ndarray,
    rare_totals: np.ndarray,
    common_words: CommonWords,
    strength: float,
) -> dict:
    """Count and smooth one shard's trigrams, and build a trie of log10 probabilities and backoff weights.

    ``rare_totals`` holds the corpus-wide count of each rare word that these trigrams predict.
    """
    vocabulary, (unigram_level, bigram_level, trigram_level) = count_paths(
        trigrams, counts
    )
    previous = vocabulary[unigram_level.words]
    predicted = vocabulary[bigram_level.words]
    context_counts = common_words.counts_of(previous, unigram_level.counts)[
        bigram_level.parents
    ]
    bigram_counts = common_words.pair_counts_of(
        previous[bigram_level.parents], predicted, bigram_level.counts
    )
    rare_counts = np.bincount(
        np.searchsorted(vocabulary, rare_totals["word"]),
        rare_totals["n"],
        len(vocabulary),
    )[bigram_level.words]
    bigram_probs = (
        bigram_counts + strength * common_words.probabilities(predicted, rare_counts)
    ) / (context_counts + strength)
    # The first token of a text has no trigram context.
    has_history = (previous != BOUNDARY)[bigram_level.parents][trigram_level.parents]
    trigram_probs = (
        bigram_probs[trigram_level.parents]
        + trigram_level.counts * has_history / strength
    )
    deferred_log_factors = np.log10(rare_counts + 1)
    bigram_values = {
        "probability": np.log10(bigram_probs) - deferred_log_factors,
        "backoff": _log_backoff_weights(bigram_counts, predicted, strength),
    }
    trigram_values = {
        "probability": np.log10(trigram_probs)
        - deferred_log_factors[trigram_level.parents]
    }
    arrays = build_trie_arrays(
        vocabulary,
        [unigram_level, bigram_level, trigram_level],
        [{}, bigram_values, trigram_values],
    )
    return arrays | {
        "counts": elias_fano.encode(lengths_to_offsets(unigram_level.counts)),
        "strength": np.array([strength], float),
    }


def _score_tokens(
    trigrams: np.ndarray, arrays: dict, common_words: CommonWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's contribution to its text's score, and the training count of its previous token."""
    trie = NgramTrie(arrays)
    cumulative_counts = elias_fano.EliasFano(arrays["counts"])
    unigram_nodes, bigram_nodes, trigram_nodes = trie.walk(trigrams)
    counts = common_words.counts_of(trigrams[PREVIOUS], -1)
    rare_idx = np.flatnonzero((counts < 0) & (unigram_nodes >= 0))
    counts = np.maximum(counts, 0)
    counts[rare_idx] = (
        cumulative_counts[unigram_nodes[rare_idx] + 1]
        - cumulative_counts[unigram_nodes[rare_idx]]
    )
    strength = arrays["strength"][0]
    predicted = trigrams[PREDICTED]
    # A bigram missing from this shard is unseen, unless it is hot and all its trigrams went to other shards.
    hot_counts = common_words.pair_counts_of(trigrams[PREVIOUS], predicted, 0)
    fallback_log_probs = np.log10(
        (hot_counts + strength * common_words.probabilities(predicted, 0))
        / (counts + strength)
    )
    log_probs = trie.values(
        "probability",
        2,
        trigram_nodes,
        trie.values("probability", 1, bigram_nodes, fallback_log_probs),
    )
    # Apply the deferred count factor of a rare previous word, whose count is available in this shard.
    log_probs[rare_idx] += np.log10(counts[rare_idx] + 1)
    return (
        log_probs
        + trie.values(
            "backoff",
            1,
            bigram_nodes,
            _log_backoff_weights(hot_counts, predicted, strength),
        ),
        counts,
    )


def _build_training_packets(
    trigrams: np.ndarray, counts: np.ndarray, common_words: CommonWords, num_shards: int
) -> pa.RecordBatch:
    """Serialise trigrams and their counts into one row per shard, using the smallest dtype that fits the counts."""
    order, shard_ids, sizes = group_by_destination(
        common_words.shards_of(trigrams, num_shards)
    )
    counts = counts[order].astype(np.min_scalar_type(counts.max(initial=0)))
    columns = [
        shard_ids,
        *encode_trigrams(trigrams.take(order, axis=1), sizes),
        to_binary(counts, sizes),
    ]
    widths = np.full(len(shard_ids), counts.itemsize, np.int8)
    return pa.record_batch(
        [*columns, widths], ["shard", "codes", "hashes", "counts", "count_bytes"]
    )


def _decode_counts(packets: pa.Table) -> np.ndarray:
    encoded = zip(
        packets["counts"].to_pylist(), packets["count_bytes"].to_pylist(), strict=True
    )
    return np.concatenate(
        [
            np.empty(0, int),
            *(np.frombuffer(data, f"u{width}").astype(int) for data, width in encoded),
        ]
    )


def _merge_shard_word_counts(
    words: np.ndarray, shard_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the counts by predicted word and shard, sorted by word."""
    order = np.lexsort((shard_ids, words))
    starts, _ = find_runs(words[order], shard_ids[order])
    first_idx = order[starts]
    return np.rec.fromarrays(
        [
            words[first_idx],
            shard_ids[first_idx],
            np.add.reduceat(counts[order], starts),
        ],
        _SHARD_WORD_COUNT_DTYPE,
    )


def _build_rare_count_packets(
    texts: DataFrame, folder: str, num_shards: int, num_buckets: int
) -> DataFrame:
    """Aggregate rare word counts in ``num_buckets`` buckets, and route each total to every shard that predicts the word."""
    schema = "shard long, rare binary"
    if not num_buckets:
        return create_local_df(texts.sparkSession, [], schema)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_words = CommonWords.load(f"{folder}/{_WORDS}")
        for batch in rebatch_by_text_size(batches):
            trigrams, _ = common_words.trigrams(batch["text"])
            trigrams = trigrams.compress(trigrams[PREDICTED] >= FIRST_RARE_CODE, axis=1)
            words = trigrams[PREDICTED]
            shard_counts = _merge_shard_word_counts(
                words, common_words.shards_of(trigrams, num_shards), np.ones_like(words)
            )
            order, bucket_ids, sizes = group_by_destination(
                shard_counts["word"] % num_buckets
            )
            yield pa.record_batch(
                {"bucket": bucket_ids, "uses": to_binary(shard_counts[order], sizes)}
            )

    def aggregate_counts(packets: pa.Table) -> pa.Table:
        shard_counts = from_binary(packets["uses"], _SHARD_WORD_COUNT_DTYPE)
        shard_counts = _merge_shard_word_counts(
            shard_counts["word"], shard_counts["shard"], shard_counts["n"]
        )
        starts, lengths = find_runs(shard_counts["word"])
        totals = np.rec.fromarrays(
            [
                shard_counts["word"],
                np.repeat(np.add.reduceat(shard_counts["n"], starts), lengths),
            ],
            _WORD_COUNT_DTYPE,
        )
        order, shard_ids, sizes = group_by_destination(shard_counts["shard"])
        return pa.table({"shard": shard_ids, "rare": to_binary(totals[order], sizes)})

    return (
        texts.mapInArrow(emit_partial_counts, "bucket long, uses binary")
        .groupBy("bucket")
        .applyInArrow(aggregate_counts, schema)
    )


def _write_shards(
    texts: DataFrame,
    hot_trigrams: DataFrame,
    rare_counts: DataFrame,
    folder: str,
    num_shards: int,
    strength: float,
) -> None:
    """Write one trie per shard from the pre-counted ``hot_trigrams``, the texts' other trigrams, and ``rare_counts``."""

    def emit_non_hot_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_words = CommonWords.load(f"{folder}/{_WORDS}")
        for batch in rebatch_by_text_size(batches):
            trigrams, counts = count_trigrams(common_words.trigrams(batch["text"])[0])
            non_hot_mask = ~common_words.is_hot(trigrams)
            yield _build_training_packets(
                trigrams.compress(non_hot_mask, axis=1),
                counts[non_hot_mask],
                common_words,
                num_shards,
            )

    def emit_hot_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words = CommonWords.load(f"{folder}/{_WORDS}")
        for batch in batches:
            trigrams = np.stack([batch[name].to_numpy() for name in TRIGRAM_COLUMNS])
            yield _build_training_packets(
                trigrams, batch["n"].to_numpy(), common_words, num_shards
            )

    def write_shard(key: tuple, packets: pa.Table, rare_packets: pa.Table) -> pa.Table:
        filename = _shard_filename(key[0].as_py())
        common_words = CommonWords.load(f"{folder}/{_WORDS}")
        rare_totals = from_binary(rare_packets["rare"], _WORD_COUNT_DTYPE)
        arrays = _build_shard_arrays(
            decode_trigrams(packets),
            _decode_counts(packets),
            rare_totals,
            common_words,
            strength,
        )
        with create_file(f"{folder}/{filename}") as stream:
            ArrayWriter(stream, _MAGIC).finish(arrays)
        sizes = {
            "bigrams": len(arrays["probability1"]),
            "trigrams": len(arrays["probability2"]),
        }
        sizes["bytes"] = sum(array.nbytes for array in arrays.values())
        return pa.Table.from_pylist([{"file": filename, **sizes}])

    schema = f"{_PACKET_SCHEMA}, counts binary, count_bytes byte"
    packets = (
        texts.mapInArrow(emit_non_hot_packets, schema)
        .union(hot_trigrams.mapInArrow(emit_hot_packets, schema))
        .groupBy("shard")
    )
    # Cogroup with the full list of shards so that a shard with no trigrams still gets a file.
    all_shards = (
        texts.sparkSession.range(num_shards)
        .toDF("shard")
        .withColumn("rare", F.lit(b""))
    )
    cogrouped = packets.cogroup(all_shards.union(rare_counts).groupBy("shard"))
    files.write_manifest(
        cogrouped.applyInArrow(
            write_shard, "file string, bigrams long, trigrams long, bytes long"
        ),
        folder,
    )


def _build_scoring_packets(
    docs: pa.RecordBatch, common_words: CommonWords, num_shards: int
) -> pa.RecordBatch:
    """Serialise the documents' trigrams into one row per shard, with per-document trigram counts."""
    trigrams, doc_idx = common_words.trigrams(docs["text"])
    order, shard_ids, sizes = group_by_destination(
        common_words.shards_of(trigrams, num_shards)
    )
    packet_idx = parent_indices(sizes)
    doc_idx = doc_idx[order]
    starts, counts = find_runs(packet_idx, doc_idx)
    doc_ids = docs["doc_id"].take(doc_idx[starts])
    docs_per_packet = np.bincount(packet_idx[starts])
    # A negative count marks a document with a null id.
    counts = np.where(
        doc_ids.is_null().to_numpy(zero_copy_only=False), -counts, counts
    ).astype(np.int32)
    columns = [shard_ids, *encode_trigrams(trigrams.take(order, axis=1), sizes), sizes]
    columns += [
        to_binary(doc_ids.fill_null(0).to_numpy(), docs_per_packet),
        to_binary(counts, docs_per_packet),
    ]
    return pa.record_batch(
        columns, ["shard", "codes", "hashes", "tokens", "doc_ids", "counts"]
    )


def _compute_partial_sums(
    packets: pa.RecordBatch, arrays: dict, common_words: CommonWords
) -> np.ndarray:
    """Compute one shard's partial sums per document. Every token appears as the previous token exactly once."""
    scores, counts = _score_tokens(decode_trigrams(packets), arrays, common_words)
    signed_counts = from_binary(packets["counts"], np.int32).astype(int)
    starts = lengths_to_offsets(np.abs(signed_counts))[:-1]
    base_scores = np.log10((counts + 1) / (common_words.totals.sum() + 1))
    sums = [
        np.add.reduceat(values, starts)
        for values in ((counts > 0).astype(int), base_scores, scores)
    ]
    return np.rec.fromarrays(
        [
            from_binary(packets["doc_ids"], np.int64),
            signed_counts < 0,
            np.abs(signed_counts),
            *sums,
        ],
        _PARTIAL_SUM_DTYPE,
    )


def _merge_partial_sums(partial_sums: np.ndarray) -> np.ndarray:
    """Merge partial sums into one record per document."""
    partial_sums = partial_sums[
        np.lexsort((partial_sums["lacks_id"], partial_sums["doc_id"]))
    ]
    starts, _ = find_runs(partial_sums["doc_id"], partial_sums["lacks_id"])
    totals = partial_sums[starts]
    for name in _SUM_COLUMN_TYPES:
        totals[name] = np.add.reduceat(partial_sums[name], starts)
    return totals


def _aggregate_bucket(packets: pa.Table) -> pa.Table:
    totals = _merge_partial_sums(from_binary(packets["parts"], _PARTIAL_SUM_DTYPE))
    columns = {
        name: np.ascontiguousarray(totals[name]) for name in _PARTIAL_SUM_DTYPE.names
    }
    return pa.table(
        {
            "doc_id": pa.array(columns.pop("doc_id"), mask=columns.pop("lacks_id")),
            **columns,
        }
    )


@dataclass(frozen=True)
class TrigramModel:
    """A trigram model stored in a folder accessible to all executors."""

    folder: str
    shards: int
    train_tokens: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        strength: float = 100,
        common_word_fraction: float = 1e-7,
        shard_tokens: int = 2**20,
    ) -> "TrigramModel":
        """Train on every row's text and write the model to a new folder, with about ``shard_tokens`` per shard.

        Null text is treated as empty, and every word keeps its own count. A word that makes up
        ``common_word_fraction`` of the tokens gets a short code and an entry in the lookup table that all tasks read,
        which affects scores only through quantisation. With no training rows, every score is 0.
        """
        spark = docs.sparkSession
        corpus = select_id_and_text(docs)
        files.require_empty(spark, folder)
        common_words = count_common_words(
            corpus, common_word_fraction, int(_HOT_SHARE_OF_SHARD * shard_tokens)
        )
        num_tokens = int(common_words.totals[0])
        num_shards = max(-(-num_tokens // shard_tokens), 1)
        num_rare_tokens = num_tokens - int(common_words.counts.sum())
        with staging_scope(spark):
            hot_trigrams, common_words = count_hot_trigrams(
                corpus.select("text"), common_words
            )
            common_words.save(f"{folder}/{_WORDS}")
            rare_counts = _build_rare_count_packets(
                corpus.select("text"),
                folder,
                num_shards,
                -(-num_rare_tokens // shard_tokens),
            )
            _write_shards(
                corpus.select("text"),
                hot_trigrams,
                rare_counts,
                folder,
                num_shards,
                strength,
            )
        filesystem.write_text(
            spark,
            f"{folder}/{_SETTINGS}",
            json.dumps({"shards": num_shards, "train_tokens": num_tokens}),
        )
        return cls(folder, num_shards, num_tokens)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load a model that ``train`` wrote to ``folder``."""
        return cls(
            folder, **json.loads(filesystem.read_text(spark, f"{folder}/{_SETTINGS}"))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per ``doc_id``.

        ``score`` comes from this model, and ``base_score`` from an exact add-one unigram model. A null or empty text
        has only the end-of-text token. Rows with the same id, including null, are aggregated as one document.
        """
        folder = self.folder
        num_shards = self.shards
        num_buckets = docs.count() // _DOCUMENTS_PER_BUCKET + 1

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            common_words = CommonWords.load(f"{folder}/{_WORDS}")
            return (
                _build_scoring_packets(batch, common_words, num_shards)
                for batch in rebatch_by_text_size(batches)
            )

        def score_packets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_words = CommonWords.load(f"{folder}/{_WORDS}")
            for batch in batches:
                shard_sums = []
                for start, size in zip(
                    *find_runs(batch["shard"].to_numpy()), strict=True
                ):
                    packets = batch.slice(start, size)
                    arrays = memory_map_arrays(
                        f"{folder}/{_shard_filename(packets['shard'][0].as_py())}",
                        _MAGIC,
                    )
                    for packet_slice in batch_slices(
                        packets["tokens"].to_numpy(), _TOKENS_PER_BATCH
                    ):
                        shard_sums.append(
                            _compute_partial_sums(
                                packets[packet_slice], arrays, common_words
                            )
                        )
                partial_sums = _merge_partial_sums(np.concatenate(shard_sums))
                order, bucket_ids, sizes = group_by_destination(
                    mix64(partial_sums["doc_id"].astype(np.uint64)) % num_buckets
                )
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids,
                        "parts": to_binary(partial_sums[order], sizes),
                    }
                )

        packets = select_id_and_text(docs).mapInArrow(
            emit_packets,
            f"{_PACKET_SCHEMA}, tokens long, doc_ids binary, counts binary",
        )
        # Rebalancing splits a skewed shard's packets across tasks, which all memory-map the same file.
        rebalanced = packets.withColumn(
            "task", F.floor(F.col("shard") / _SHARDS_PER_TASK)
        ).hint("rebalance", "task")
        partial_sums = rebalanced.sortWithinPartitions("shard").mapInArrow(
            score_packets, "bucket long, parts binary"
        )
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {"doc_id": "long", **_SUM_COLUMN_TYPES}.items()
        )
        return partial_sums.groupBy("bucket").applyInArrow(_aggregate_bucket, schema)
