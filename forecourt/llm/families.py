"""Group shingle sets into candidate *families* so that similar sets always share one. Most sets belong to none.

Size banding alone still leaves a constant fraction of all pairs to compare. Families are built by prefix filtering
(Chaudhuri et al., 2006), with all tokens in one global order, rarest first. If two sets must share ``n`` tokens, each
has at least ``n`` shared tokens from their first common token onward. A set therefore only needs edges for tokens
with such a suffix. Boilerplate shared by many documents sorts last, so it only links sets that mostly consist of it.

A *token* is a pair of adjacent shingles in the set's sorted array. Unrelated texts share common phrases, but rarely
such a pair. Tokens are shuffled to the shard that counts them, and the counts to their set's bucket, packed into
binary packets rather than as individual rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm import arrays
from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_search,
    from_binary,
    mix64,
    lengths_to_offsets,
    find_runs,
    to_binary,
)
from forecourt.llm.components import connected_components, with_component
from forecourt.llm.shingles import SimilarityConfig, ShingleSets
from forecourt.llm.tables import materialize
from forecourt.llm.words import rebatch_by_text_size
from forecourt.runtime import broadcast

# A token is hot if it occurs in at least HOT_HOLDERS sets and makes up at least 1 / HOT_TOKENS of all occurrences, so
# there are at most HOT_TOKENS of them. To avoid skew, they are counted by aggregation and salted across all shards.
HOT_HOLDERS = 1024
HOT_TOKENS = 2**20

_MAX_REPORTED_SETS = 8
_SHARDS_PER_BUCKET = 2
_SHARED_COUNT_DTYPE = np.dtype(
    [("set_key", "i8"), ("spread", "i1"), ("anchor", "i8"), ("tokens", "i4")]
)
_SET_SCHEMA = """doc_id long, text_hash long, n_shingles long, set_key long, set_check long,
    frequent array<struct<token: long, holders: long, anchor: long>>"""


def _uses_shingle_pairs(rule: SimilarityConfig) -> bool:
    """Return whether tokens are shingle pairs. Low thresholds preserve too few pairs, so they use single shingles."""
    return rule.percent >= 75


def _min_token_overlap(rule: SimilarityConfig) -> Column:
    """Return a set's minimum token overlap with any similar set. Each differing shingle breaks at most two pairs."""
    return F.expr(
        f"n_shingles - n_shingles * {(2 if _uses_shingle_pairs(rule) else 1) * (100 - rule.percent)} DIV 100"
    )


def _extract_tokens(
    sets: ShingleSets, keys: np.ndarray, rule: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the sets and return their tokens, along with the set key for each token."""
    keys, first_idx = np.unique(keys, return_index=True)
    sets = sets.take(first_idx)
    tokens = sets.values
    offsets = lengths_to_offsets(sets.sizes[sets.sizes > 0])
    if _uses_shingle_pairs(rule):
        previous = np.roll(tokens, 1)
        previous[offsets[:-1]] = tokens[offsets[1:] - 1]
        tokens = mix64(previous * GOLDEN_RATIO_64 + tokens)
    return tokens.view(np.int64), np.repeat(keys, sets.sizes)


def describe_sets(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles`` and set digest. The first row of each batch also lists its frequent tokens."""

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            sets = ShingleSets.of(batch["text"], rule.shingle_words)
            keys, checksums = sets.digests()
            tokens, set_keys = _extract_tokens(sets, keys, rule)
            sorted_tokens = np.sort(tokens)
            starts, counts = find_runs(sorted_tokens)
            frequent = sorted_tokens[starts[counts >= _MAX_REPORTED_SETS]]
            counts = counts[counts >= _MAX_REPORTED_SETS]
            frequent_idx = binary_search(frequent, tokens)
            anchors = np.full(len(frequent), np.iinfo(np.int64).max)
            np.minimum.at(
                anchors, frequent_idx[frequent_idx >= 0], set_keys[frequent_idx >= 0]
            )
            token_stats = pa.StructArray.from_arrays(
                [frequent, counts, anchors], ["token", "holders", "anchor"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": sets.sizes,
                    "set_key": keys,
                    "set_check": checksums,
                    "frequent": arrays.to_lists(
                        token_stats, len(token_stats) * (np.arange(len(batch)) == 0)
                    ),
                }
            )

    return docs.mapInArrow(describe_partition, _SET_SCHEMA)


@dataclass(frozen=True)
class _HotTokens:
    """Hot tokens in ascending order, each with the number of sets containing it and its anchor."""

    tokens: np.ndarray
    holders: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, sets: DataFrame, total: int) -> "_HotTokens":
        token_stats = (
            sets.select(F.inline("frequent"))
            .groupBy("token")
            .agg(F.sum("holders").alias("n"), F.min("anchor"))
        )
        hot = (
            token_stats.filter(F.col("n") >= max(HOT_HOLDERS, total / HOT_TOKENS))
            .toArrow()
            .sort_by("token")
        )
        return cls(*(column.to_numpy() for column in hot.columns))


def _count_shared_tokens(packets: pa.Table, hot: _HotTokens) -> np.ndarray:
    """Count each set's shared tokens by sort key: ``spread`` (bit length of the token's frequency) and ``anchor``."""
    keys, set_idx = arrays.dictionary_encode(from_binary(packets["keys"], np.int64))
    set_idx = np.repeat(set_idx, from_binary(packets["counts"], np.uint32))
    tokens = from_binary(packets["tokens"], np.int64)
    order = np.argsort(tokens)
    starts, counts = find_runs(tokens[order])
    tokens = tokens[order[starts]]
    is_candidate = (counts > 1) | (binary_search(hot.tokens, tokens) >= 0)
    tokens = tokens[is_candidate]
    set_idx = set_idx[order[np.repeat(is_candidate, counts)]]

    # Deduplicate (token, set) pairs, since multiple tasks may emit copies of the same set.
    token_idx, set_idx = np.divmod(
        arrays.distinct(
            arrays.parent_indices(counts[is_candidate]) * len(keys) + set_idx
        ),
        len(keys),
    )
    starts, set_counts = find_runs(token_idx)
    anchors = keys[set_idx[starts]]
    hot_idx = binary_search(hot.tokens, tokens)
    set_counts[hot_idx >= 0], anchors[hot_idx >= 0] = (
        hot.holders[hot_idx[hot_idx >= 0]],
        hot.anchors[hot_idx[hot_idx >= 0]],
    )
    rows = pa.table(
        {
            "set_key": keys[set_idx],
            "spread": np.frexp(set_counts)[1][token_idx],
            "anchor": anchors[token_idx],
        }
    )
    groups = rows.filter(set_counts[token_idx] > 1).group_by(
        rows.column_names, use_threads=False
    )
    shared_counts = groups.aggregate([([], "count_all")])
    return np.rec.fromarrays(
        [column.to_numpy() for column in shared_counts.columns], _SHARED_COUNT_DTYPE
    )


def _build_bucket_anchor_edges(packets: pa.Table, min_overlaps: pa.Table) -> pa.Table:
    """Link each set to the anchors of its prefix tokens: those that start a suffix of >= ``needed`` shared tokens."""
    min_overlaps = min_overlaps.sort_by(
        [("set_key", "ascending"), ("needed", "ascending")]
    )
    shared = from_binary(packets["shared"], _SHARED_COUNT_DTYPE)
    shared = shared[np.lexsort((shared["anchor"], shared["spread"], shared["set_key"]))]
    (starts, sizes), offsets = find_runs(shared["set_key"]), lengths_to_offsets(
        shared["tokens"]
    )
    suffix_sizes = np.repeat(offsets[starts + sizes], sizes) - offsets[:-1]
    prefix = shared[
        suffix_sizes
        >= min_overlaps["needed"].to_numpy()[
            binary_search(min_overlaps["set_key"].to_numpy(), shared["set_key"])
        ]
    ]
    edges = pa.table(
        {name: np.ascontiguousarray(prefix[name]) for name in ("set_key", "anchor")}
    )
    return edges.group_by(edges.column_names, use_threads=False).aggregate([])


def _build_anchor_edges(
    docs: DataFrame, sets: DataFrame, rule: SimilarityConfig, shard_tokens: int
) -> DataFrame:
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = max(-(-total // shard_tokens), 1)
    n_buckets = -(-n_shards // _SHARDS_PER_BUCKET)
    hot = broadcast(docs.sparkSession, _HotTokens.of(sets, total))

    def pack_tokens_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_keys = arrays.RecentKeyCache()
        for batch in rebatch_by_text_size(batches):
            shingles = ShingleSets.of(batch["text"], rule.shingle_words)
            keys, _ = shingles.digests()
            unseen_idx = np.flatnonzero(~seen_keys.add(keys))
            tokens, set_keys = _extract_tokens(
                shingles.take(unseen_idx), keys[unseen_idx], rule
            )
            salts = set_keys * (binary_search(hot.value.tokens, tokens) >= 0)
            order, shard_ids, sizes = arrays.group_by_destination(
                (tokens + salts) % n_shards
            )
            packet_idx = arrays.parent_indices(sizes)
            starts, counts = find_runs(packet_idx, set_keys[order])
            sets_per_packet = np.bincount(packet_idx[starts], minlength=len(sizes))
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "tokens": to_binary(tokens[order], sizes),
                    "keys": to_binary(set_keys[order[starts]], sets_per_packet),
                    "counts": to_binary(counts.astype(np.uint32), sets_per_packet),
                }
            )

    def count_shard_tokens(packets: pa.Table) -> pa.Table:
        shared = _count_shared_tokens(packets, hot.value)
        order, bucket_ids, sizes = arrays.group_by_destination(
            shared["set_key"] % n_buckets
        )
        return pa.table(
            {"bucket": bucket_ids, "shared": to_binary(shared[order], sizes)}
        )

    packets = docs.select("text").mapInArrow(
        pack_tokens_by_shard, "shard long, tokens binary, keys binary, counts binary"
    )
    shared_counts = (
        packets.groupBy("shard")
        .applyInArrow(count_shard_tokens, "bucket long, shared binary")
        .groupBy("bucket")
    )
    min_overlaps = sets.select(
        "set_key", _min_token_overlap(rule).alias("needed")
    ).distinct()
    min_overlaps = min_overlaps.withColumn(
        "bucket", F.pmod("set_key", F.lit(n_buckets))
    ).groupBy("bucket")
    return shared_counts.cogroup(min_overlaps).applyInArrow(
        _build_bucket_anchor_edges, "set_key long, anchor long"
    )


def find_candidate_families(
    docs: DataFrame, sets: DataFrame, rule: SimilarityConfig, shard_tokens: int
) -> DataFrame:
    """Return the ``family`` of each ``set_key`` that may have a similar set.

    ``sets`` is the materialized output of ``describe_sets``. A token's *anchor* is the smallest key among the sets
    containing it, so linking sets to anchors connects all sets that share the token.
    """
    edges = materialize(_build_anchor_edges(docs, sets, rule, shard_tokens))
    return with_component(
        edges.select("set_key").distinct(),
        "set_key",
        connected_components(edges),
        "family",
    )
