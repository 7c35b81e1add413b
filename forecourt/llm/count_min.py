"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that scales with its input.

A fixed-size sketch saturates on a large corpus, and an adequately sized one does not fit on a single machine. The
counters are therefore sharded, with all counters for a key in the same shard. Each partition sketches its own keys
and emits the non-zero counters. A task then merges one shard's partial sketches and answers the queries for its keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import from_binary, mix64, find_runs, to_binary

_MAX_COUNTER_VALUE = 255
_BATCHES_PER_SKETCH = 50


@dataclass(frozen=True)
class CountMinConfig:
    """Sketch dimensions. With the defaults, about one in 600 keys that occur once is falsely reported as repeated."""

    depth: int = 3
    shard_width: int = 2**20
    keys_per_shard: int = 2**17

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat index of each key's counter in every row of its shard."""
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return (
            rows * self.shard_width
            + mix64(keys.view(np.uint64) + rows) % self.shard_width
        ).astype(np.int64)

    def frequent(
        self, keys_df: DataFrame, query_df: DataFrame, at_least: int
    ) -> DataFrame:
        """Return the ``query_df`` rows whose hashed ``key`` is estimated to occur ``at_least`` times in ``keys_df``.

        The sketch never underestimates, so there are no false negatives. ``keys_df`` is scanned twice.
        """
        num_shards = max(-(-keys_df.count() // self.keys_per_shard), 1)
        shard_size = self.depth * self.shard_width

        def build_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_group in batched(batches, _BATCHES_PER_SKETCH):
                keys = np.concatenate(
                    [batch["key"].to_numpy() for batch in batch_group]
                )
                global_cells = np.sort(
                    keys % num_shards * shard_size + self._cells(keys), axis=None
                )
                cell_starts, counts = find_runs(global_cells)
                shard_ids, cells = np.divmod(global_cells[cell_starts], shard_size)
                shard_starts, sizes = find_runs(shard_ids)
                counts = np.minimum(counts, _MAX_COUNTER_VALUE).astype(np.uint8)
                columns = [
                    shard_ids[shard_starts],
                    to_binary(cells.astype(np.uint32), sizes),
                    to_binary(counts, sizes),
                ]
                yield pa.record_batch(columns, ["shard", "cells", "counts"])

        def query_shard(queries: pa.Table, sketches: pa.Table) -> pa.Table:
            cells = from_binary(sketches["cells"], np.uint32)
            counts = from_binary(sketches["counts"], np.uint8)
            estimates = np.bincount(cells, counts, shard_size)[
                self._cells(queries["key"].to_numpy())
            ].min(axis=0)
            return queries.filter(
                estimates >= min(at_least, _MAX_COUNTER_VALUE)
            ).drop_columns("shard")

        sketches = keys_df.select("key").mapInArrow(
            build_sketches, "shard long, cells binary, counts binary"
        )
        queries = query_df.withColumn("shard", F.pmod("key", F.lit(num_shards)))
        return (
            queries.groupBy("shard")
            .cogroup(sketches.groupBy("shard"))
            .applyInArrow(query_shard, query_df.schema)
        )
