"""What the geometric operators share. Their tables hold an array of doubles in the column ``point``."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.hashing import uniform

SQUARED_NORM = "aggregate(point, 0D, (total, x) -> total + x * x)"


def as_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The points of a non-empty Arrow batch, one per matrix row."""
    return pc.list_flatten(rows["point"]).to_numpy().reshape(rows.num_rows, -1)


def as_literal(numbers: np.ndarray) -> Column:
    """A vector or matrix as an array literal."""

    def sql(part: np.ndarray) -> str:
        return (
            f"array({', '.join(map(sql, part))})" if part.ndim else f"{float(part)!r}D"
        )

    return F.expr(sql(numbers)).cast(
        "array<" * numbers.ndim + "double" + ">" * numbers.ndim
    )


def dot(point: Column, vector: np.ndarray) -> Column:
    """The inner product of each point with a fixed vector."""
    return F.aggregate(
        F.zip_with(point, as_literal(vector), lambda x, y: x * y),
        F.lit(0.0),
        lambda a, b: a + b,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances from each row of ``left`` to each row of ``right``."""
    left_norms = (left**2).sum(axis=1, keepdims=True)
    right_norms = (right**2).sum(axis=1, keepdims=True)
    squared = np.hstack([-2 * left, left_norms, np.ones_like(left_norms)]) @ (
        np.hstack([right, np.ones_like(right_norms), right_norms]).T
    )
    # The matrix product is fast, but loses all precision where two points nearly coincide.
    rows, columns = np.divmod(np.flatnonzero(squared <= 1e-8 * left_norms), len(right))
    squared[rows, columns] = ((left[rows] - right[columns]) ** 2).sum(axis=1)
    return squared


def sum_over_batches(
    table: DataFrame,
    measure: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Add up ``measure`` of every batch. Each task shuffles the non-zero cells of one array of this ``shape``."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        amounts = sum(map(measure, batches), np.zeros(shape))
        yield pa.record_batch(
            {"cell": np.flatnonzero(amounts), "amount": amounts[amounts != 0]}
        )

    summed = (
        table.mapInArrow(per_task, "cell bigint, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    amounts = np.zeros(shape)
    amounts.put(*(column.to_numpy() for column in summed.columns))
    return amounts


def sum_over(
    points: DataFrame,
    measure: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like ``sum_over_batches``, for a ``measure`` of the matrix of a batch's points."""
    return sum_over_batches(
        points.select("point"), lambda batch: measure(as_matrix(batch)), shape
    )


def cross_products(points: DataFrame, width: int) -> np.ndarray:
    """The sum of every point's outer product with itself."""
    return sum_over(points, lambda matrix: matrix.T @ matrix, (width, width))


def with_priority(points: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Prepare standardised points for priority sampling (Duffield, Lund and Thorup, 2007).

    The rows with the highest ``priority`` form a sample that favours points far from the mean. The
    handful of giant channels, which a uniform sample would miss, are then all but certain to be in it.
    """
    sized = points.withColumn("importance", F.expr(f"1 + {SQUARED_NORM} / size(point)"))
    return sized.withColumn("priority", F.col("importance") / uniform(*keys, seed=seed))


def priority_threshold(population: Column, drawn: int) -> Column:
    """A priority that about twice ``drawn`` rows or more exceed.

    Filtering by it first keeps every task from sending its own top rows to the one that picks the sample.
    """
    return population / (2 * drawn)


def weighted_sample(top: pa.Table, drawn: int) -> tuple[np.ndarray, np.ndarray]:
    """From the ``drawn`` rows of highest priority, the sampled points and how many points each stands for.

    Where fewer rows exist the sample is the whole, and every weight is 1.
    """
    top = top.sort_by([("priority", "descending")])
    if len(top) < drawn:
        return as_matrix(top), np.ones(len(top))
    sample = top.slice(0, drawn - 1)
    threshold = top["priority"][-1].as_py()
    return as_matrix(sample), np.maximum(
        1.0, threshold / sample["importance"].to_numpy()
    )
