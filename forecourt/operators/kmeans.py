"""K-means that updates multiple runs in each pass over the data.

Ten initializations for each of six values of k require sixty fits. MLlib runs them sequentially,
each with dozens of passes, and does not accept initial centres. Here all runs are initialized from
one set of k-means|| candidates (Bahmani et al., 2012), then share each pass over the full dataset
until they converge.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.hashing import uniform
from forecourt.operators.points import (
    SQUARED_NORM,
    as_literal,
    as_matrix,
    squared_distances,
    sum_over,
)

NUM_STARTS = 10
MAX_ITERATIONS = 300

# A run has converged when the sum of its squared centre shifts is at most this value.
TOLERANCE = 1e-4

# Minimum number of k-means|| sampling rounds, and the expected number of candidates per round.
INIT_STEPS = 2
OVERSAMPLING = 256

# Squared distances are scaled by this factor and rounded, so floating-point error does not break ties.
_TIE_SCALE = 1e10

_TRIALS_PER_CENTRE = 3


@dataclass(frozen=True)
class Clustering:
    """A k-means result: centres (one per row), cluster sizes, sum of squared distances and iteration count."""

    centres: np.ndarray
    sizes: np.ndarray
    inertia: float
    iterations: int = 1


def nearest_centre(centres: np.ndarray) -> Column:
    """Return a struct with each point's nearest ``cluster`` and the ``distance`` to its centre.

    Cluster IDs start at 0, and ties resolve to the lowest ID.
    """

    def score_centre(centre: Column, cluster_id: Column) -> Column:
        diffs = F.zip_with("point", centre, lambda x, y: x - y)
        return F.aggregate(
            diffs,
            F.lit(0.0),
            lambda acc, diff: acc + diff * diff,
            lambda sq_dist: F.struct(
                F.rint(sq_dist * _TIE_SCALE),
                cluster_id.alias("cluster"),
                F.sqrt(sq_dist).alias("distance"),
            ),
        )

    return F.array_min(F.transform(as_literal(centres), score_centre))


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the weighted count, squared distance sum and coordinate sums of the points nearest each centre."""
    sq_dists = squared_distances(centres, points)
    labels = np.rint(sq_dists * _TIE_SCALE).argmin(axis=0)
    membership = (labels == np.arange(len(centres))[:, None]) * weights
    return np.column_stack(
        [
            membership.sum(axis=1),
            (membership * sq_dists).sum(axis=1),
            membership @ points,
        ]
    )


def _update_centres(centres: np.ndarray, stats: np.ndarray) -> Clustering:
    """Move each centre to the mean of its assigned points. Empty clusters keep their current centre."""
    sizes = stats[:, 0]
    costs = stats[:, 1]
    sums = stats[:, 2:]
    means = np.divide(
        sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    cost_reduction = sizes @ ((means - centres) ** 2).sum(axis=1)
    return Clustering(means, sizes, max(float(costs.sum() - cost_reduction), 0.0))


def _aggregate_cluster_stats(
    points: DataFrame, runs: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate ``_compute_cluster_stats`` for every set of centres in ``runs`` in a single pass over all points."""
    end_offsets = np.cumsum([len(centres) for centres in runs])
    stats = sum_over(
        points,
        lambda matrix: np.vstack(
            [
                _compute_cluster_stats(matrix, np.ones(len(matrix)), centres)
                for centres in runs
            ]
        ),
        (end_offsets[-1], runs[0].shape[1] + 2),
    )
    return np.split(stats, end_offsets[:-1])


def _squared_centre_shift(old_centres: np.ndarray, new_centres: np.ndarray) -> float:
    return float(((new_centres - old_centres) ** 2).sum())


def settle(
    points: DataFrame,
    runs: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm over all points from each set of initial centres. Converged runs skip later passes."""
    active, results = dict(enumerate(runs)), {}
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        run_stats = _aggregate_cluster_stats(points, list(active.values()))
        updates = {
            run: _update_centres(active[run], stats)
            for run, stats in zip(active, run_stats, strict=True)
        }
        results |= {
            run: replace(update, iterations=iteration)
            for run, update in updates.items()
        }
        active = {
            run: update.centres
            for run, update in updates.items()
            if _squared_centre_shift(active[run], update.centres) > tolerance
        }
    return [results[run] for run in range(len(runs))]


def _sample_by_cost(
    points: DataFrame, keys: Sequence[str], cost: Column, total_cost: float, seed: str
) -> np.ndarray:
    """Sample rows with probability proportional to their cost and return the distinct points."""
    sample = (
        points.filter(uniform(*keys, seed=seed) * total_cost < OVERSAMPLING * cost)
        .select("point")
        .toArrow()
    )
    return np.unique(as_matrix(sample), axis=0)


def _min_squared_distance(candidates: np.ndarray) -> Column:
    """Return the squared distance from each point to its nearest candidate."""

    @F.arrow_udf("double")
    def compute_min_sq_dist(points: pa.Array) -> pa.Array:
        return pa.array(
            squared_distances(candidates, as_matrix(pa.table({"point": points}))).min(
                axis=0
            )
        )

    return compute_min_sq_dist("point")


def _sample_seed_candidates(
    points: DataFrame, keys: Sequence[str], min_count: int, seed: int
) -> Clustering | None:
    """Sample k-means|| candidates, each moved to the mean of its assigned points and weighted by their count.

    Returns at least ``min_count`` candidates, unless there are fewer distinct points.
    """
    # Standardized points have zero mean, so the first round measures distance from the origin.
    cost = F.expr(f"1 + {SQUARED_NORM}")
    total_cost = points.agg(F.sum(cost)).first()[0]
    samples = []
    clustering = None
    while total_cost and (
        len(samples) < INIT_STEPS or len(clustering.sizes) < min_count
    ):
        samples.append(
            _sample_by_cost(points, keys, cost, total_cost, f"{seed}/{len(samples)}")
        )
        candidates = np.vstack(samples)
        (stats,) = _aggregate_cluster_stats(points, [candidates])
        non_empty = stats[:, 0] > 0
        clustering = _update_centres(candidates[non_empty], stats[non_empty])
        cost = _min_squared_distance(candidates)
        total_cost = (
            float(stats[:, 1].sum())
            if (stats[:, 1] * _TIE_SCALE > stats[:, 0]).any()
            else 0
        )
    return clustering


def _init_centres(
    candidates: Clustering, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Recluster the weighted candidates into ``k`` centres using greedy k-means++ initialization."""
    means = candidates.centres
    weights = candidates.sizes
    centre_indices = [rng.choice(len(means), p=weights / weights.sum())]
    costs = squared_distances(means[centre_indices], means)[0] * weights
    while len(centre_indices) < k:
        trial_indices = rng.choice(
            len(means), size=_TRIALS_PER_CENTRE, p=costs / costs.sum()
        )
        trial_costs = np.minimum(
            costs, squared_distances(means[trial_indices], means) * weights
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        centre_indices.append(trial_indices[best_trial])
        costs = trial_costs[best_trial]

    centres = means[centre_indices]
    for _ in range(MAX_ITERATIONS):
        previous = centres
        centres = _update_centres(
            centres, _compute_cluster_stats(means, weights, centres)
        ).centres
        if np.array_equal(previous, centres):
            break
    return centres


def _clustering_sort_key(clustering: Clustering) -> tuple[int, float]:
    """Rank clusterings by fewest empty clusters, then by lowest inertia."""
    return int((clustering.sizes == 0).sum()), float(f"{clustering.inertia:.10g}")


def fit(
    points: DataFrame,
    keys: Sequence[str],
    cluster_counts: Iterable[int],
    seed: int,
    num_starts: int = NUM_STARTS,
) -> dict[int, Clustering]:
    """Fit k-means on standardized points and return the best of ``num_starts`` runs for each k.

    Each k is capped at the number of distinct points. ``keys`` identify a point and make the result
    deterministic for a given seed, regardless of partitioning or the other values of k requested.
    """
    cluster_counts = sorted(cluster_counts)
    cached_points = points.select(*keys, "point").persist()
    try:
        candidates = _sample_seed_candidates(
            cached_points, keys, cluster_counts[-1], seed
        )
        k_values = (
            sorted({min(k, len(candidates.sizes)) for k in cluster_counts})
            if candidates
            else []
        )
        runs = [
            _init_centres(candidates, k, np.random.default_rng([seed, k, n]))
            for k in k_values
            for n in range(num_starts)
        ]
        results = settle(cached_points, runs)
    finally:
        cached_points.unpersist()
    return {
        k: min(
            (result for result in results if len(result.sizes) == k),
            key=_clustering_sort_key,
        )
        for k in k_values
    }
