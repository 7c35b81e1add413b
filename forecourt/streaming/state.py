"""Stateful operators for update-mode streams, where updating a key requires only that key's previous state.

Each operator pre-aggregates rows by key on the map side, so a hot key does not overload the task holding its state.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def deduplicate_by_key(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` over the lifetime of the stream. The state stores only the keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[key].dictionary_encode("encode").indices, return_index=True
                )[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _reduced(stream: DataFrame, keys: Sequence[str], agg_func: str) -> DataFrame:
    """Pre-aggregate all non-key columns by ``keys`` within each Arrow batch, without a shuffle or state.

    Each output batch is sorted by key to improve shuffle compression.
    """
    columns = stream.columns
    measures = [name for name in columns if name not in keys]
    sort_order = [(key, "ascending") for key in keys]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(keys, use_threads=False)
            aggregated = groups.aggregate([(name, agg_func) for name in measures])
            yield from aggregated.rename_columns([*keys, *measures]).select(
                columns
            ).sort_by(sort_order).to_batches()

    return stream.mapInArrow(aggregate_batches, stream.schema)


def track_latest_versions(stream: DataFrame) -> DataFrame:
    """Emit each new maximum ``version`` per ``key`` (both string columns), along with the version it ``replaced``.

    Keys that differ only in their last two bytes share a state entry, so sequential IDs need one call per 100 keys.
    """

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_versions = json.loads(state.get[0]) if state.exists else {}
        updates = {}
        for batch in batches:
            for key, version in zip(batch["key"], batch["version"], strict=True):
                if version > updates.get(key, stored_versions.get(key, "")):
                    updates[key] = version
        if updates:
            state.update((json.dumps(stored_versions | updates),))
            yield pd.DataFrame(
                {
                    "version": list(updates.values()),
                    "replaced": [stored_versions.get(key) for key in updates],
                }
            )

    with_key_prefix = _reduced(stream, ["key"], "max").withColumn(
        "stem", F.expr("left(hex(key), 2 * octet_length(key) - 4)")
    )
    return with_key_prefix.groupBy("stem").applyInPandasWithState(
        update_state,
        "version string, replaced string",
        "versions string",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def running_totals(
    stream: DataFrame, keys: Sequence[str], facets: tuple[str, str], flag_column: str
) -> DataFrame:
    """Sum all other columns, which must be non-null, by ``keys`` and each of the two ``facets`` separately.

    The added ``flag_column`` is true for totals by the first facet. Each row is shuffled once and added to both.
    All totals are emitted for every key in a batch, whereas a built-in aggregation would emit only the updated ones.
    """
    group_columns = [*keys, *facets]
    measures = stream.drop(*group_columns).columns
    output_schema = stream.select(
        *keys, F.lit(True).alias(flag_column), *facets, *measures
    ).schema.toNullable()
    output_columns = pd.Index(output_schema.names)
    num_group_columns = len(group_columns)

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_rows = json.loads(state.get[0]) if state.exists else []
        totals = {
            tuple(row[len(keys) : num_group_columns + 1]): row[num_group_columns + 1 :]
            for row in stored_rows
        }
        for row in chain.from_iterable(
            batch.to_numpy(object).tolist() for batch in batches
        ):
            first_facet, second_facet, *amounts = row[len(keys) :]
            for facet_key in ((True, first_facet, None), (False, None, second_facet)):
                totals[facet_key] = (
                    list(map(add, amounts, totals[facet_key]))
                    if facet_key in totals
                    else amounts
                )
        rows = [[*key, *facet_key, *amounts] for facet_key, amounts in totals.items()]
        state.update((json.dumps(rows),))
        yield pd.DataFrame(np.array(rows, object), columns=output_columns)

    grouped = _reduced(
        stream.select(*group_columns, *measures), group_columns, "sum"
    ).groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "totals string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
