"""Compute a bin-packing plan for sequences using only the histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear program (Gilmore and
Gomory, 1961) minimises the number of sequences, as fractional configuration counts, needed to cover the histogram. It
is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): every length has a dual price, a knapsack finds
the highest-value configurations at those prices, and covering a length lowers its price. Running time depends only on
the capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

Configuration = tuple[int, ...]

# Approximate number of steps in which a sweep (one run of multiplicative weights) covers each length's demand.
_STEPS = 12
# Price decay per step in each successive sweep: large to estimate the prices, then small to refine the solution.
_LEARNING_RATES = (0.004, 0.1, 0.04, 0.015, 0.005, 0.002)


@dataclass(frozen=True)
class PackingPlan:
    """The number of sequences per configuration, and a lower bound on the sequence count of any packing."""

    uses: dict[Configuration, int]
    lower_bound: int

    @property
    def sequences(self) -> int:
        """The total number of sequences."""
        return sum(self.uses.values())


def solve_unbounded_knapsack(
    prices: np.ndarray,
) -> tuple[np.ndarray, list[Configuration]]:
    """Return the maximum total price and the lengths that achieve it, for every knapsack size up to the capacity."""
    values, solutions = np.zeros(len(prices)), [()]
    for size in range(1, len(prices)):
        # Choosing a zero-price length represents leaving that much space unused.
        candidates = prices[size:0:-1] + values[:size]
        remainder = int(candidates.argmax())
        values[size] = candidates[remainder]
        solutions.append(
            (size - remainder, *solutions[remainder])
            if prices[size - remainder]
            else solutions[remainder]
        )
    return values, solutions


def _run_multiplicative_weights(
    demand: np.ndarray, prices: np.ndarray, learning_rate: float
) -> tuple[Counter, np.ndarray]:
    """Run one sweep, returning a fractional cover of ``demand`` and the mean prices (up to scale)."""
    capacity, has_demand = len(demand) - 1, demand > 0
    config_counts = Counter()
    remaining = demand.astype(float)
    step_sizes = np.maximum(demand / _STEPS, 1).tolist()
    price_sum = np.zeros(len(demand))
    while (uncovered := np.flatnonzero(remaining > 1e-6)).size:
        current_prices = prices * np.exp(
            -learning_rate * _STEPS * (1 - remaining / np.maximum(demand, 1))
        )
        if remaining @ np.arange(capacity + 1) > demand @ np.arange(capacity + 1) / 4:
            price_sum += current_prices * has_demand / (current_prices @ demand)
        current_prices[remaining <= 1e-6] = 0
        values, solutions = solve_unbounded_knapsack(current_prices)
        # One knapsack table gives the best configuration containing each length. Near-optimal configurations with
        # disjoint lengths do not affect each other's prices, so apply all of them before repricing.
        config_values = current_prices[uncovered] + values[capacity - uncovered]
        updated_lengths: set[int] = set()
        for length in uncovered[
            config_values >= config_values.max() * (1 - learning_rate / 2)
        ][::-1].tolist():
            lengths = (length, *solutions[capacity - length])
            if updated_lengths.isdisjoint(lengths):
                increment = min(
                    min(step_sizes[item], remaining[item]) / lengths.count(item)
                    for item in set(lengths)
                )
                config_counts[tuple(sorted(lengths, reverse=True))] += increment
                updated_lengths.update(lengths)
                for item in lengths:
                    remaining[item] -= increment
    return config_counts, price_sum


def _round_solution(
    fractional_solution: Counter, demand: np.ndarray
) -> dict[Configuration, int]:
    """Round configuration counts down to integers, then pack the remaining pieces with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    bins_by_free_space: dict[int, Counter] = defaultdict(Counter)
    free_spaces: list[int] = []

    def add_bins(lengths: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(lengths)
            if not bins_by_free_space[free_space]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space][lengths] += count

    for lengths, fractional_count in fractional_solution.most_common():
        count = min(
            int(fractional_count + 1e-6),
            *(remaining[item] // lengths.count(item) for item in set(lengths)),
        )
        add_bins(lengths, count)
        for n in lengths:
            remaining[n] -= count

    for length in range(capacity, 0, -1):
        while remaining[length]:
            if (best_fit_idx := bisect_left(free_spaces, length)) == len(free_spaces):
                lengths, count = (), -(-remaining[length] // (capacity // length))
            else:
                lengths, count = bins_by_free_space[free_spaces[best_fit_idx]].popitem()
                if not bins_by_free_space[free_spaces[best_fit_idx]]:
                    del free_spaces[best_fit_idx]
            n = min((capacity - sum(lengths)) // length, remaining[length])
            num_filled = min(count, remaining[length] // n)
            add_bins(lengths + (length,) * n, num_filled)
            add_bins(lengths, count - num_filled if lengths else 0)
            remaining[length] -= num_filled * n
    return {
        lengths: count
        for free_space in free_spaces
        for lengths, count in sorted(
            bins_by_free_space[free_space].items(), reverse=True
        )
    }


def plan_packing(
    histogram: dict[int, int], capacity: int, tolerance: float = 0.001
) -> PackingPlan:
    """Pack exactly the pieces in ``histogram`` (length to count), aiming for the fewest sequences of ``capacity``.

    Each sweep is warm-started from the previous sweep's prices. Stop once the plan is within ``tolerance`` of the
    lower bound given by those prices, or after the final learning rate.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    if not demand.any():
        return PackingPlan({}, 0)
    # Initialise prices to the lengths, biased slightly towards long pieces because they are harder to place.
    prices = np.arange(capacity + 1) ** 1.005 * (demand > 0)
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for learning_rate in _LEARNING_RATES:
        fractional_solution, prices = _run_multiplicative_weights(
            demand, prices, learning_rate
        )
        plans.append(_round_solution(fractional_solution, demand))
        # Dual bound: the sequences must cover every piece, and no sequence's value exceeds the knapsack optimum.
        lower_bound = max(
            lower_bound,
            math.ceil(
                prices
                @ demand
                / solve_unbounded_knapsack(prices)[0][capacity]
                * (1 - 1e-12)
            ),
        )
        if min(sum(plan.values()) for plan in plans) <= math.ceil(
            lower_bound * (1 + tolerance)
        ):
            break
    return PackingPlan(min(plans, key=lambda plan: sum(plan.values())), lower_bound)
