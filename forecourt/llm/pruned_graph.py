"""A robust-pruned proximity graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019).

Search and pruning are batched so that they run as vectorized array operations. Node lists are padded with
``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import concat_ranges, find_runs

NO_NODE = -1

_NODES_PER_BATCH = 256
_EXPANDED_PER_STEP = 4


@dataclass(frozen=True)
class GraphConfig:
    """Graph build settings: maximum out-degree, beam width, pruning relaxation and number of entry points.

    An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target, in squared distance.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2
    entry_points: int = 16


def _top_k(
    nodes: np.ndarray, similarity: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(-similarity, axis=1)[:, :k]
    return (
        np.take_along_axis(nodes, order, 1),
        np.take_along_axis(similarity, order, 1),
        order,
    )


def beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` nearest visited nodes, nearest first, and all nodes it expanded."""
    rows = np.arange(len(queries))[:, None]
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, entry_points] = visited[:, NO_NODE] = True
    entry_similarity = np.einsum("qd,ed->qe", queries, vectors[entry_points])
    beam, similarity, _ = _top_k(
        np.tile(entry_points, (len(queries), 1)), entry_similarity, beam_width
    )
    is_open, expanded = np.ones(beam.shape, bool), []
    while is_open.any():
        candidates = []
        for _ in range(_EXPANDED_PER_STEP):
            slot = is_open.argmax(axis=1)[:, None]
            node = np.where(is_open[rows, slot], beam[rows, slot], NO_NODE)
            is_open[rows, slot] = False
            neighbours = np.where(node == NO_NODE, NO_NODE, edges[node[:, 0]])
            candidates.append(np.where(visited[rows, neighbours], NO_NODE, neighbours))
            visited[rows, neighbours] = True
            expanded.append(node)
        candidates = np.hstack(candidates)
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        scores = np.full(candidates.shape, -np.inf, np.float32)
        scores[query_idx, candidate_idx] = np.einsum(
            "nd,nd->n",
            queries.take(query_idx, 0),
            vectors.take(candidates[query_idx, candidate_idx], 0),
        )
        beam, similarity, order = _top_k(
            np.hstack([beam, candidates]), np.hstack([similarity, scores]), beam_width
        )
        is_open = np.take_along_axis(
            np.hstack([is_open, candidates != NO_NODE]), order, 1
        )
    return beam, np.hstack(expanded)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, preferring close candidates in diverse directions."""
    rows = np.arange(len(nodes))
    is_valid = (candidates != NO_NODE) & (candidates != nodes[:, None])
    similarity = np.where(
        is_valid, np.einsum("nd,npd->np", vectors[nodes], vectors[candidates]), -np.inf
    )
    candidates, similarity, _ = _top_k(
        np.where(is_valid, candidates, NO_NODE),
        similarity,
        max(is_valid.sum(axis=1).max(), 1),
    )
    candidate_vectors = vectors[candidates]
    distances = np.maximum(1 - similarity, 1e-9)
    # Occlusion factor: a candidate's distance to the node divided by its distance to the closest selected neighbour.
    occlusion = np.where(candidates == NO_NODE, np.inf, 0).astype(np.float32)
    selected = np.full((len(nodes), config.degree), NO_NODE, np.int32)
    for edge_idx in range(config.degree):
        # Select unoccluded candidates first so that a dense cluster cannot use up every edge.
        slot = (
            (occlusion >= 1).astype(np.int8) + (occlusion >= config.relaxation)
        ).argmin(axis=1)
        selected[:, edge_idx] = np.where(
            occlusion[rows, slot] < config.relaxation, candidates[rows, slot], NO_NODE
        )
        distances_to_selected = np.maximum(
            1
            - (candidate_vectors @ candidate_vectors[rows, slot][:, :, None])[:, :, 0],
            1e-9,
        )
        np.maximum(occlusion, distances / distances_to_selected, out=occlusion)
        occlusion[rows, slot] = np.inf
    return selected


def _add_reverse_edges(
    vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add edges from the neighbours of new nodes back to them, pruning any adjacency list that overflows."""
    source, slot = np.nonzero(edges[nodes] != NO_NODE)
    order = np.argsort(edges[nodes[source], slot], kind="stable")
    source, target = nodes[source[order]], edges[nodes[source], slot][order]
    starts, counts = find_runs(target)
    degrees = (edges[target[starts]] != NO_NODE).sum(axis=1)
    has_capacity = degrees + counts <= edges.shape[1]
    can_append = np.repeat(has_capacity, counts)
    edges[
        target[can_append], concat_ranges(degrees[has_capacity], counts[has_capacity])
    ] = source[can_append]
    overflow = np.flatnonzero(~has_capacity)
    for batch in (
        overflow[start : start + _NODES_PER_BATCH]
        for start in range(0, len(overflow), _NODES_PER_BATCH)
    ):
        new_edges = np.full((len(batch), counts[batch].max()), NO_NODE)
        new_edges[np.arange(new_edges.shape[1]) < counts[batch, None]] = source[
            concat_ranges(starts[batch], counts[batch])
        ]
        nodes_to_prune = target[starts[batch]]
        _set_edges(
            vectors,
            edges,
            nodes_to_prune,
            np.hstack([edges[nodes_to_prune], new_edges]),
            config,
        )


def _set_edges(
    vectors: np.ndarray,
    edges: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    config: GraphConfig,
) -> None:
    edges[nodes, : config.degree], edges[nodes, config.degree :] = (
        robust_prune(vectors, nodes, candidates, config),
        NO_NODE,
    )


def _complete_entry_points(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return ``entry_points`` plus the extra entry points needed to make every node reachable."""
    visited = np.zeros(len(edges) + 1, bool)
    frontier = entry_points
    all_entry_points = [entry_points]
    visited[NO_NODE] = True
    while True:
        visited[frontier] = True
        if visited.all():
            return np.concatenate(all_entry_points)
        neighbours = np.unique(edges[frontier])
        frontier = neighbours[~visited[neighbours]]
        if not len(frontier):
            all_entry_points.append(frontier := visited.argmin(keepdims=True))


def build_graph(
    vectors: np.ndarray, config: GraphConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return adjacency lists and entry points that reach every node. The vectors should be in random order."""
    edges = np.full((len(vectors), config.degree * 3 // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(vectors):
        # Nodes in the same batch cannot find each other, so keep batches small relative to the graph.
        nodes = np.arange(
            n_inserted,
            min(n_inserted + min(-(-n_inserted // 4), _NODES_PER_BATCH), len(vectors)),
        )
        entry_points = np.arange(min(n_inserted, config.entry_points))
        _, candidates = beam_search(
            vectors, edges, entry_points, vectors[nodes], config.build_beam
        )
        _set_edges(vectors, edges, nodes, candidates, config)
        _add_reverse_edges(vectors, edges, nodes, config)
        n_inserted += len(nodes)
    nodes_to_prune = np.flatnonzero((edges != NO_NODE).sum(axis=1) > config.degree)
    for start in range(0, len(nodes_to_prune), _NODES_PER_BATCH):
        nodes = nodes_to_prune[start : start + _NODES_PER_BATCH]
        _set_edges(vectors, edges, nodes, edges[nodes], config)
    edges = edges[:, : config.degree]
    return edges, _complete_entry_points(
        edges, np.arange(min(len(vectors), config.entry_points))
    )
