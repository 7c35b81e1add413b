"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The plan is computed from the length histogram (see ``packing_plan``), which has at most ``capacity`` rows. It
defines numbered slots for each length; the pieces of each length are also numbered and joined to their slots.

A null or empty text yields one piece containing the end-of-text token id. Rows with duplicate or null ids are packed
independently, like any other row. An empty input yields no pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import parent_indices, concat_ranges, to_binary
from forecourt.llm.packing_plan import PackingPlan, plan_packing
from forecourt.llm.tables import select_id_and_text, materialize
from forecourt.llm.tokens import Encoder, Vocabulary
from forecourt.llm.words import rebatch_by_text_size
from forecourt.runtime import broadcast, collect_bounded, create_local_df


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenise and split documents into pieces: ``doc_id``, 0-based ``piece``, ``start``, ``length``, binary ``ids``.

    Every piece except a document's first has exactly ``capacity`` tokens.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = broadcast(docs.sparkSession, Encoder(vocabulary))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            token_ids, doc_lengths = encoder.value.encode(batch["text"])
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = parent_indices(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(token_ids, lengths),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """For each configuration and length, yield its range of piece numbers and the position of the first piece."""
    assigned, sequence_id = Counter(), 0
    for lengths, num_sequences in plan.uses.items():
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, assigned[length], assigned[
                length
            ] + num_sequences * per_sequence, per_sequence, sequence_id, offset
            assigned[length] += num_sequences * per_sequence
            offset += length * per_sequence
        sequence_id += num_sequences


def _number_pieces_by_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, salting each length into about sqrt(count) buckets to limit skew."""
    buckets_per_length = [
        (length, math.isqrt(count)) for length, count in histogram.items()
    ]
    buckets = F.broadcast(
        create_local_df(
            pieces.sparkSession, buckets_per_length, "length long, buckets long"
        )
    )
    salted = pieces.join(buckets, "length").select(
        "row",
        "length",
        F.pmod(F.xxhash64("row.doc_id", "row.piece"), "buckets").alias("bucket"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        salted.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", preceding_count.alias("before"))
    )
    window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    piece_number = F.col("before") + F.row_number().over(window) - 1
    return salted.join(bucket_offsets, ["length", "bucket"]).select(
        "row", "length", piece_number.alias("number")
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``split_documents`` a 0-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    Only ``doc_id``, ``piece`` and ``length`` are required; other columns are passed through.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(
            materialized.groupBy("length").count(), capacity, "piece lengths"
        )
    )
    slots = create_local_df(
        pieces.sparkSession,
        _iter_slots(plan_packing(histogram, capacity)),
        "length long, low long, high long, each long, first_sequence long, first_offset long",
    )
    numbered = _number_pieces_by_length(
        materialized.select(F.struct("*").alias("row"), "length"), histogram
    )
    # Safe to broadcast: the plan's size is bounded by the capacity and the number of steps per solver sweep.
    assigned = numbered.join(F.broadcast(slots), "length").filter(
        "number >= low AND number < high"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (number - low) DIV each AS sequence_id",
        "first_offset + (number - low) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its binary ``ids`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
