"""Exact least squares regression with one-hot encoded categories, scalable to any number of dealers.

One coefficient per dealer would require a vector as long as the dealer list in every task, and MLlib's
exact solver is limited to 4096 features. Dealer fixed effects are therefore absorbed (Frisch-Waugh-Lovell
theorem): the other coefficients are estimated from within-dealer variation, a system of a few dozen
equations, and each dealer's effect is its mean residual, stored in a lookup table.

The normal equations are built from grouped counts and sums, so one-hot rows are never materialised.
"""

import json
from dataclasses import asdict, dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.encoding import ModelInputs, null_safe_join_key, levels
from forecourt.operators.joins import Lookup
from forecourt.operators.points import as_literal, sum_over_batches
from forecourt.operators.reshape import cells
from forecourt.operators.scaling import Scaler
from forecourt.runtime import (
    checkpoint,
    collect_bounded,
    run_in_parallel,
    create_local_df,
)
from forecourt.sources.outputs import OutputFolder

# Relative tolerance below which an eigenvalue is treated as floating-point noise.
_EPSILON = 1e-12

# Single-level dummy category. Its indicator is the constant term (always 1), in slot 0.
_CONSTANT = "_constant"
_GROUP_BATCH_SIZE = 1024

Level = tuple[str, str | None]


class _EntityMoments(NamedTuple):
    """Moments of the entity mean vectors: size-weighted cross products, unweighted mean and scatter matrix."""

    between: np.ndarray
    centre: np.ndarray
    scatter: np.ndarray


@dataclass(frozen=True)
class _DesignMatrix:
    """Implicit design matrix. Slots are ordered: constant, scaled numeric features, indicators, target."""

    train: DataFrame
    inputs: ModelInputs
    scaler: Scaler
    indicators: list[Level]

    @property
    def width(self) -> int:
        return len(self.inputs.numbers) + len(self.indicators) + 2

    def _amounts(self) -> dict[int, Column]:
        """Return expressions for the scaled numeric features and the target, keyed by slot."""
        scaled = dict(enumerate(map(self.scaler.z_score, self.inputs.numbers), 1))
        return scaled | {self.width - 1: F.col(self.inputs.target).cast("double")}

    def _group_means(self, sums_df: DataFrame) -> DataFrame:
        """Return each ``group`` with its ``size`` and its sparse mean vector as ``slots`` and ``values``.

        ``sums_df`` must contain the group, the categories, a row count ``n`` and the numeric sums as ``x<slot>``.
        """
        numeric_exprs = self._amounts()
        categories = [_CONSTANT, *self.inputs.categories]
        sum_cols = [f"x{slot}" for slot in numeric_exprs]
        unpivoted = cells(
            sums_df.withColumn(_CONSTANT, F.lit(None)),
            categories,
            keep=["group", "n", *sum_cols],
        )
        unpivoted = unpivoted.groupBy("group", "column_name", "value")
        level_sums_df = unpivoted.agg(
            *[F.sum(name).alias(name) for name in ("n", *sum_cols)]
        )
        indexed_levels = [
            (0, (_CONSTANT, None)),
            *enumerate(self.indicators, len(self.inputs.numbers) + 1),
        ]
        slots_df = _build_level_lookup(
            self.train.sparkSession,
            [(*level, slot) for slot, level in indexed_levels],
            "slot int",
        )
        slot_sums_df = level_sums_df.withColumn(
            "_key", null_safe_join_key("value")
        ).join(slots_df, ["column_name", "_key"])
        groups_df = slot_sums_df.groupBy("group").agg(
            *[
                F.expr(f"sum(if(slot = 0, {name}, 0)) AS {name}")
                for name in ("n", *sum_cols)
            ],
            F.collect_list(F.struct("slot", "n")).alias("counted"),
        )
        return groups_df.selectExpr(
            "group",
            "n AS size",
            f"concat(counted.slot, array({', '.join(map(str, numeric_exprs))})) AS slots",
            f"transform(concat(counted.n, array({', '.join(sum_cols)})), total -> total / n) AS values",
        )

    def _mean_products(self, means_df: DataFrame) -> np.ndarray:
        """Return the size-weighted and unweighted sums of the outer products of the group means."""
        width = self.width

        def compute_products(batch: pa.RecordBatch) -> np.ndarray:
            products = np.zeros((2, width, width))
            for chunk in (
                batch.slice(start, _GROUP_BATCH_SIZE)
                for start in range(0, len(batch), _GROUP_BATCH_SIZE)
            ):
                active_slots, col_indices = np.unique(
                    chunk["slots"].flatten(), return_inverse=True
                )
                means = np.zeros((len(chunk), len(active_slots)))
                means[pc.list_parent_indices(chunk["slots"]), col_indices] = chunk[
                    "values"
                ].flatten()
                products[:, *np.ix_(active_slots, active_slots)] += (
                    means.T * chunk["size"].to_numpy()
                ) @ means, means.T @ means
            return products

        return sum_over_batches(
            means_df.drop("group"), compute_products, (2, width, width)
        )

    def row_products(self) -> np.ndarray:
        """Compute the Gram matrix of the design matrix, excluding the constant term.

        Rows with the same categories share their indicators, so only numeric-by-numeric products need
        row-level sums. All other products are derived from the group means.
        """
        numeric_exprs = self._amounts()
        product_aggs = [
            F.sum(left * right)
            for left in numeric_exprs.values()
            for right in numeric_exprs.values()
        ]
        sum_aggs = [
            F.sum(expr).alias(f"x{slot}") for slot, expr in numeric_exprs.items()
        ]
        groups = self.train.groupBy(*self.inputs.categories)
        groups = groups.agg(
            F.count("*").alias("n"), *sum_aggs, F.array(*product_aggs).alias("products")
        )
        groups = checkpoint(groups.withColumn("group", F.monotonically_increasing_id()))
        (products, _), numeric_products = run_in_parallel(
            self.train.sparkSession,
            lambda: self._mean_products(self._group_means(groups)),
            groups.agg(
                *[F.sum(F.col("products")[index]) for index in range(len(product_aggs))]
            ).first,
        )
        products[np.ix_(list(numeric_exprs), list(numeric_exprs))] = np.reshape(
            numeric_products, (len(numeric_exprs), -1)
        )
        return products[1:, 1:]

    def entity_moments(self) -> tuple[DataFrame, _EntityMoments]:
        """Return the checkpointed entity means and their moments."""
        numeric_exprs = {f"x{slot}": expr for slot, expr in self._amounts().items()}
        rows_df = self.train.withColumns(
            {"group": F.col(self.inputs.entity), "n": F.lit(1), **numeric_exprs}
        )
        means_df = checkpoint(self._group_means(rows_df))
        # The row for the constant term holds the entity count and the sum of the entity means.
        weighted, unweighted = self._mean_products(means_df)
        count, sums = unweighted[0, 0], unweighted[0, 1:]
        return means_df, _EntityMoments(
            weighted[1:, 1:],
            sums / count,
            unweighted[1:, 1:] - np.outer(sums, sums) / count,
        )


def _build_level_lookup(
    spark: SparkSession, rows: list[tuple], field_ddl: str
) -> DataFrame:
    """Build a lookup keyed by ``column_name`` and ``_key``. Safe to broadcast, as ``fit`` caps the level count."""
    lookup_df = create_local_df(
        spark, rows, f"column_name string, value string, {field_ddl}"
    )
    return F.broadcast(
        lookup_df.withColumn("_key", null_safe_join_key("value")).drop("value")
    )


def _residual_weights(coefficients: np.ndarray) -> np.ndarray:
    """Return the vector whose dot product with a design matrix row is its residual (target minus fitted value)."""
    return np.append(-coefficients, 1.0)


def _solve_coefficients(gram: np.ndarray, moments: _EntityMoments) -> np.ndarray:
    """Solve for the coefficients given the Gram matrix and the entity moments.

    The indicators are collinear, so the solution is not unique. This returns the one that minimises the joint
    norm of the coefficients and entity effects, which treats an unseen level as an average one.
    """
    within = gram - moments.between
    eigenvalues, eigenvectors = np.linalg.eigh(within[:-1, :-1])
    is_nonzero = eigenvalues > _EPSILON * np.diag(gram)[:-1].max()
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    base_solution = range_basis @ (
        range_basis.T @ within[:-1, -1] / eigenvalues[is_nonzero]
    )

    # Moving within the null space shifts weight between coefficients and entity effects without changing the fit.
    hessian = null_basis.T @ (null_basis + moments.scatter[:-1, :-1] @ null_basis)
    neg_gradient = (
        null_basis.T @ moments.scatter[:-1] @ _residual_weights(base_solution)
    )
    return base_solution + null_basis @ np.linalg.solve(hessian, neg_gradient)


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept, scaled numeric and indicator coefficients, and entity fixed effects."""

    name: ClassVar[str] = "Linear Regression"

    inputs: ModelInputs
    scaler: Scaler
    indicators: list[Level]
    coefficients: list[float]
    intercept: float
    effects: Lookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, inputs: ModelInputs, max_levels: int = 10_000
    ) -> "LinearModel":
        """Fit the model on a materialised training DataFrame. Only aggregates are shuffled, never raw rows.

        Memory use is quadratic in the total number of category levels, excluding the entity: 0.8 GB at the
        default ``max_levels``. Input with more than ``max_levels`` levels is rejected.
        """
        spark = train_df.sparkSession
        scaler, level_rows = run_in_parallel(
            spark,
            lambda: Scaler.fit(train_df, inputs.numbers),
            lambda: collect_bounded(
                levels(train_df, inputs.categories),
                max_levels,
                f"values of {inputs.categories}",
            ),
        )
        if not level_rows:
            raise ValueError("There are no rows to train on")
        indicators = sorted(
            map(tuple, level_rows),
            key=lambda level: (level[0], level[1] is None, level[1]),
        )
        design = _DesignMatrix(train_df, inputs, scaler, indicators)
        gram, (entity_means_df, moments) = run_in_parallel(
            spark, design.row_products, design.entity_moments
        )
        coefficients = _solve_coefficients(gram, moments)

        residual_weights = _residual_weights(coefficients)
        slot_weights = as_literal(np.append(0.0, residual_weights))
        terms = F.zip_with(
            "slots", "values", lambda slot, value: slot_weights[slot] * value
        )
        effect = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x).alias("_effect")
        effects_df = entity_means_df.select(
            null_safe_join_key("group").alias("_key"), effect
        )
        intercept = float(moments.centre @ residual_weights)
        return cls(
            inputs,
            scaler,
            indicators,
            coefficients.tolist(),
            intercept,
            Lookup.of_stored(effects_df),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``all_seen``, which is true if the row's entity and levels were seen in training.

        An unseen level contributes zero, and an unseen entity falls back to the mean effect.
        """
        numeric_cols = self.inputs.numbers
        terms = [
            self.scaler.z_score(name) * weight
            for name, weight in zip(numeric_cols, self.coefficients, strict=False)
        ]
        effect_cols = [f"_effect_of_{name}" for name in self.inputs.categories]
        level_weights = zip(
            self.indicators, self.coefficients[len(numeric_cols) :], strict=True
        )
        weight_rows = [(*level, weight) for level, weight in level_weights]
        for name, effect_col in zip(self.inputs.categories, effect_cols, strict=True):
            lookup_df = _build_level_lookup(
                df.sparkSession,
                [row for row in weight_rows if row[0] == name],
                f"{effect_col} double",
            )
            df = df.withColumn("_key", null_safe_join_key(name)).join(
                lookup_df.drop("column_name"), "_key", "left"
            )
        terms += [F.coalesce(effect_col, F.lit(0.0)) for effect_col in effect_cols]
        output_exprs = {
            "predicted": sum(terms, F.coalesce("_effect", F.lit(self.intercept))),
            "all_seen": sum(map(F.col, effect_cols), F.col("_effect")).isNotNull(),
        }
        joined_df = self.effects.attach(
            df.withColumn("_key", null_safe_join_key(self.inputs.entity)), ["_key"]
        )
        return joined_df.withColumns(output_exprs).drop("_key", "_effect", *effect_cols)

    def save(self, output: OutputFolder) -> None:
        """Write ``model.json`` and the ``effects`` table."""
        output.table("effects", self.effects.table)
        metadata = {
            "name": self.name,
            "inputs": asdict(self.inputs),
            "scaler": asdict(self.scaler),
            "indicators": self.indicators,
            "coefficients": self.coefficients,
            "intercept": self.intercept,
        }
        output.text("model.json", json.dumps(metadata, indent=2))

    @classmethod
    def restore(
        cls, spark: SparkSession, model_dir: str, metadata: dict
    ) -> "LinearModel":
        """Load a saved model from its directory and its parsed ``model.json``."""
        return cls(
            ModelInputs.from_json(metadata["inputs"]),
            Scaler(**metadata["scaler"]),
            [tuple(level) for level in metadata["indicators"]],
            metadata["coefficients"],
            metadata["intercept"],
            Lookup.of_stored(spark.read.parquet(f"{model_dir}/effects.parquet")),
        )
