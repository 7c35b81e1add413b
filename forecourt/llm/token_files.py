"""Store a corpus as a single stream of token ids in ascending ``doc_id`` order, in compressed, seekable files.

Each range partition is written to files of bounded size, which contain these arrays:

- ``blocks``: token ids in patched frame-of-reference blocks (see ``pfor``) that span document boundaries;
- ``block_starts``: the byte offset of each block, so any range can be read without decoding the rest;
- ``doc_ids``, ``id_is_null``, ``doc_starts``: document ids, their null mask, and their token offsets in the file.

A null or empty text is encoded as just the end-of-document id. Rows with duplicate ids are all kept, ordered by a
hash of their text, and rows with a null id sort first. An empty table produces a folder with an empty manifest.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.llm import files, pfor
from forecourt.llm.arrays import lengths_to_offsets, batch_slices, to_binary
from forecourt.llm.files import ArrayWriter, memory_map_arrays
from forecourt.llm.tables import select_id_and_text
from forecourt.llm.tokens import ID_TYPE, Encoder, Vocabulary
from forecourt.llm.words import rebatch_by_text_size
from forecourt.runtime import broadcast
from forecourt.sources.task_files import create_file

MAGIC = b"PFORIDS1"


class TokenFile:
    """Random-access reader for a single token file, for use by training data loaders."""

    def __init__(self, path: str):
        arrays = memory_map_arrays(path, MAGIC)
        self._blocks = arrays["blocks"]
        self._block_starts = arrays["block_starts"]
        self.doc_ids = pa.array(arrays["doc_ids"], mask=arrays["id_is_null"])
        self.doc_starts = arrays["doc_starts"]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from offset ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.doc_starts[-1]:
            raise IndexError(
                f"Ids {start} to {stop} are not among the file's {self.doc_starts[-1]}"
            )
        first_block, offset = divmod(start, pfor.BLOCK_SIZE)
        values = pfor.decode(
            self._blocks, self._block_starts[first_block : -(-stop // pfor.BLOCK_SIZE)]
        )
        return values[offset : offset + stop - start]


def _write_file(
    path: str,
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    percentile: float,
    token_budget: int,
) -> dict:
    """Write batches until ``token_budget`` is exhausted, leaving the remaining batches for the next file."""
    doc_ids = []
    token_counts = []
    block_sizes = []
    pending_ids = np.empty(0, ID_TYPE)
    with create_file(path) as stream:
        writer = ArrayWriter(stream, MAGIC)

        def write_blocks(values: np.ndarray) -> None:
            data, sizes = pfor.encode(values, percentile)
            writer.append("blocks", data)
            block_sizes.append(sizes)

        for batch in batches:
            ids, lengths = encoder.encode(batch["text"])
            # Copy the document ids, since a slice would keep its whole batch in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            token_counts.append(lengths)
            ids = np.concatenate([pending_ids, ids])
            full_blocks, pending_ids = np.split(
                ids, [len(ids) - len(ids) % pfor.BLOCK_SIZE]
            )
            write_blocks(full_blocks)
            if (token_budget := token_budget - lengths.sum()) <= 0:
                break
        write_blocks(pending_ids)
        doc_ids = pa.concat_arrays(doc_ids)
        block_starts = lengths_to_offsets(np.concatenate(block_sizes))
        doc_starts = lengths_to_offsets(np.concatenate(token_counts))
        writer.finish(
            {
                "block_starts": block_starts[:-1],
                "doc_ids": doc_ids.fill_null(0).to_numpy(),
                "id_is_null": doc_ids.is_null().to_numpy(zero_copy_only=False),
                "doc_starts": doc_starts,
            }
        )
    return {
        "documents": len(doc_ids),
        "tokens": int(doc_starts[-1]),
        "block_bytes": int(block_starts[-1]),
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    percentile: float = 90,
    file_ids: int = 2**27,
) -> None:
    """Tokenize all texts into a new folder. Each block is packed at the bit width of its ``percentile``-th percentile.

    The writer rolls over to a new file after the batch that reaches ``file_ids`` token ids. This bounds the
    writer's in-memory index and the amount a reader fetches, regardless of the partition count.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must lie above 0 and at most at 100")
    files.require_empty(docs.sparkSession, folder)
    encoder = broadcast(docs.sparkSession, Encoder(vocabulary))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_text_size(batches)
        for file_index, first_batch in enumerate(rebatched):
            name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.pfor"
            stats = _write_file(
                f"{folder}/{name}",
                chain([first_batch], rebatched),
                encoder.value,
                percentile,
                file_ids,
            )
            yield pa.RecordBatch.from_pylist([{"file": name, **stats}])

    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    manifest_df = sorted_df.mapInArrow(
        write_partition, "file string, documents long, tokens long, block_bytes long"
    )
    files.write_manifest(manifest_df, folder)


def read_token_files(
    spark: SparkSession, folder: str, ids_per_batch: int = 1024**2
) -> DataFrame:
    """Return one row per document with ``doc_id``, global token offset ``start``, ``n_tokens`` and binary ``ids``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile(entry["path"])
            token_counts = np.diff(file.doc_starts)
            for doc_slice in batch_slices(token_counts, ids_per_batch):
                ids = file.ids(
                    file.doc_starts[doc_slice.start], file.doc_starts[doc_slice.stop]
                )
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[doc_slice],
                        "start": file.doc_starts[doc_slice] + entry["start"],
                        "n_tokens": token_counts[doc_slice],
                        "ids": to_binary(ids, token_counts[doc_slice]),
                    }
                )

    # The unpartitioned window is small: the running total covers one row per file, not per document.
    start = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    manifest_df = files.repartition_by_file(
        files.read_manifest(spark, folder).select("path", start.alias("start"))
    )
    return manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
