"""Approximate nearest neighbour search by cosine similarity, with one proximity graph per shard (see ``pruned_graph``).

Rows are hash-partitioned by id, so shards stay balanced however the vectors cluster. The index is a table that can
be persisted and searched repeatedly. Queries are replicated to every shard in blocks, and the per-shard top-k results
are merged. Scores are computed exactly, in double precision, on the original vectors.

A row is skipped if its id is null, or its vector is null, empty or zero or has a null or non-finite component.
Only vectors of the same dimension are compared. Rows with the same id count as one candidate and one query, using
the maximum score over their vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    from_lists,
    is_run_start,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    to_lists,
)
from forecourt.llm.pruned_graph import NO_NODE, GraphConfig, beam_search, build_graph
from forecourt.llm.tables import materialize

_QUERIES_PER_BATCH = 128


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _to_scaled_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert to float64, scaling each vector by a power of two so squares cannot overflow. Cosines are unchanged."""
    matrix = from_lists(embeddings)[0].astype(float).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / _l2_norms(matrix)[:, None]).astype(np.float32)


def _index_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build one shard's graph, with a node per distinct vector listing the ids that share it."""
    rows = rows.take(np.argsort(mix64(rows["vec_id"].to_numpy().view(np.uint64))))
    vec_ids = rows["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(rows["embedding"])
    vector_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    _, first_idx, inverse = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    node_idx, first_idx = np.argsort(np.argsort(first_idx))[inverse], np.sort(first_idx)
    edges, entry_points = build_graph(_l2_normalize(matrix[first_idx]), config)
    order = np.lexsort((vec_ids, node_idx))
    order = order[is_run_start(node_idx[order], vec_ids[order])]
    columns = {
        "node": np.arange(len(first_idx), dtype=np.int32),
        "vec_ids": to_lists(vec_ids[order], np.bincount(node_idx[order])),
        "edges": to_lists(edges[edges != NO_NODE], (edges != NO_NODE).sum(axis=1)),
        "is_entry": np.isin(np.arange(len(first_idx)), entry_points),
    }
    return pa.table(
        {
            name: rows[name].take(first_idx)
            for name in ("dimensions", "shard", "embedding")
        }
        | columns
    )


def _search_shard(
    queries: pa.Table, nodes: pa.Table, count: int, beam_width: int
) -> pa.Table:
    """Return each query's top ``count`` matches in one shard. The entire final beam is rescored exactly."""
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    if len(queries) and len(nodes):
        nodes = nodes.take(pc.sort_indices(nodes["node"]))
        node_vectors = _to_scaled_matrix(nodes["embedding"])
        query_vectors = _to_scaled_matrix(queries["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        (edge_targets, degrees), (vec_ids, ids_per_node) = from_lists(
            nodes["edges"]
        ), from_lists(nodes["vec_ids"])
        edges = np.full((len(nodes), max(degrees.max(), 1)), NO_NODE, np.int32)
        edges[np.arange(edges.shape[1]) < degrees[:, None]] = edge_targets
        graph = (
            _l2_normalize(node_vectors),
            edges,
            np.flatnonzero(nodes["is_entry"].to_numpy()),
        )
        node_norms = _l2_norms(node_vectors)
        query_norms = _l2_norms(query_vectors)
        for start in range(0, len(query_vectors), _QUERIES_PER_BATCH):
            nearest, _ = beam_search(
                *graph,
                _l2_normalize(query_vectors[start : start + _QUERIES_PER_BATCH]),
                beam_width,
            )
            query_idx = start + np.nonzero(nearest != NO_NODE)[0]
            node_idx = nearest[nearest != NO_NODE]
            scores = (query_vectors[query_idx] * node_vectors[node_idx]).sum(axis=1) / (
                query_norms[query_idx] * node_norms[node_idx]
            )
            # A node's first count + 1 ids are enough: ties go to the smaller id, and one may be the query's own.
            num_candidates = np.minimum(ids_per_node[node_idx], count + 1)
            query_idx = query_idx.repeat(num_candidates)
            scores = scores.repeat(num_candidates)
            candidate_ids = vec_ids[
                concat_ranges(
                    lengths_to_offsets(ids_per_node)[node_idx], num_candidates
                )
            ]
            order = np.lexsort((-scores, candidate_ids, query_idx))
            order = order[
                is_run_start(query_idx[order], candidate_ids[order])
                & (query_ids[query_idx[order]] != candidate_ids[order])
            ]
            order = order[
                np.lexsort((candidate_ids[order], -scores[order], query_idx[order]))
            ]
            starts, sizes = find_runs(query_idx[order])
            top_k = order[concat_ranges(starts, np.minimum(sizes, count))]
            results.append(
                (query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k])
            )
    columns = [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class GraphIndex:
    """A vector index backed by a materialised table with one row per node of each shard's graph."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = 8192,
        config: GraphConfig = GraphConfig(),
    ) -> "GraphIndex":
        """Index every valid (``vec_id``, ``embedding``) row, in shards of up to roughly ``shard_size`` rows.

        Search cost per shard barely depends on its size, so make shards as large as task memory allows.
        """

        def index_group(rows: pa.Table) -> pa.Table:
            return _index_shard(rows, config)

        num_shards = max(-(-vectors.count() // shard_size), 1)
        partition_keys = {
            "dimensions": F.size("embedding"),
            "shard": F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)),
        }
        # Shards are small but compute-heavy, so their partitions must not be coalesced by size.
        partitioned = (
            _filter_valid_vectors(vectors)
            .withColumns(partition_keys)
            .repartition(4 * num_shards, *partition_keys)
        )
        schema = f"""dimensions int, shard long, embedding {dict(partitioned.dtypes)["embedding"]}, node int,
            vec_ids array<long>, edges array<int>, is_entry boolean"""
        return cls(
            materialize(
                partitioned.groupBy(*partition_keys).applyInArrow(index_group, schema)
            )
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        beam_width: int = 128,
        block_size: int = 16384,
    ) -> DataFrame:
        """Return the ``count`` nearest neighbours of each query's ``vec_id``, excluding itself.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. A larger ``beam_width`` improves
        recall. Each task holds one shard and about ``block_size`` queries.
        """

        def search_group(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            return _search_shard(query_block, nodes, count, max(beam_width, count + 1))

        last_shard = self.nodes.agg(F.max("shard")).first()[0] or 0
        num_blocks = max(-(-queries.count() // block_size), 1)
        valid_queries = _filter_valid_vectors(queries).withColumns(
            {
                "dimensions": F.size("embedding"),
                "block": F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)),
            }
        )
        valid_queries = valid_queries.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard).cast("long")))
        )
        nodes = self.nodes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))
        )
        keys = ("dimensions", "shard", "block")
        num_partitions = min(2 * (last_shard + 1) * num_blocks, 2**17)
        cogrouped = (
            valid_queries.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .cogroup(nodes.repartition(num_partitions, *keys).groupBy(*keys))
        )
        candidates = cogrouped.applyInArrow(
            search_group, "query_id long, vec_id long, score double"
        )
        merged = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= count
        )
