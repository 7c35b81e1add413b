"""Input columns and feature encoding for the revenue models: numeric scaling and one-hot indices."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import with_row_number
from forecourt.operators.reshape import cells
from forecourt.operators.scaling import Scaler
from forecourt.runtime import run_in_parallel


@dataclass(frozen=True)
class ModelInputs:
    """A model's input columns. Null is a valid category, but numeric features must not be null.

    Attributes:
        key: Row identifier column.
        target: Column to predict.
        numbers: Numeric features.
        categories: Low-cardinality categorical features.
        entity: Categorical feature whose cardinality grows with the data. The models keep its values distributed.
    """

    key: str = "sale_id"
    target: str = "revenue"
    numbers: tuple[str, ...] = ("units_sold", "unit_price", "discount_pct")
    categories: tuple[str, ...] = ("brand", "fuel_type", "region")
    entity: str = "dealer"

    @property
    def texts(self) -> tuple[str, ...]:
        """All categorical feature columns, with the entity last."""
        return (*self.categories, self.entity)

    @property
    def columns(self) -> tuple[str, ...]:
        """All feature columns: numeric first, then categorical."""
        return (*self.numbers, *self.texts)

    @classmethod
    def from_json(cls, data: dict) -> "ModelInputs":
        """Create an instance from parsed JSON, converting lists to tuples."""
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in data.items()
            }
        )


def null_safe_join_key(column_name: str) -> Column:
    """Wrap a column in a struct so that nulls match in a join."""
    return F.struct(F.col(column_name).alias("value"))


def levels(train_df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the distinct (``column_name``, ``value``) pairs in the training data, including nulls."""
    return cells(train_df, columns).distinct()


@dataclass(frozen=True)
class Encoder:
    """Numeric scaling and one-hot feature indices fitted on training data.

    Feature indices start at 0: numeric features first, then each categorical column's sorted values, nulls last.
    The index mapping is stored in a DataFrame, so it supports any cardinality.
    """

    inputs: ModelInputs
    scaler: Scaler
    slots: Lookup
    feature_count: int

    @classmethod
    def fit(cls, train_df: DataFrame, inputs: ModelInputs) -> "Encoder":
        """Fit the encoder on a materialised training DataFrame."""

        def build_index_lookup() -> Lookup:
            column_position = F.array_position(
                F.lit(list(inputs.texts)), F.col("column_name")
            )
            levels_df = levels(train_df, inputs.texts).withColumn(
                "place", column_position
            )
            indexed_df = with_row_number(
                levels_df, ["place", F.asc_nulls_last("value")]
            )
            feature_index = (F.col("position") + (len(inputs.numbers) - 1)).cast("int")
            return Lookup.of(
                indexed_df.select(
                    "column_name",
                    null_safe_join_key("value").alias("_key"),
                    feature_index.alias("slot"),
                )
            )

        scaler, index_lookup = run_in_parallel(
            train_df.sparkSession,
            lambda: Scaler.fit(train_df, inputs.numbers),
            build_index_lookup,
        )
        return cls(
            inputs,
            scaler,
            index_lookup,
            len(inputs.numbers) + index_lookup.table.count(),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``z_<number>``, ``<text>_slot`` (null for a value unseen in training) and ``feature_count``."""
        df = df.withColumns(
            {f"z_{name}": self.scaler.z_score(name) for name in self.inputs.numbers}
        )
        for name in self.inputs.texts:
            column_lookup = self.slots.part(
                F.col("column_name") == name, "_key", f"slot AS {name}_slot"
            )
            df = column_lookup.attach(
                df.withColumn("_key", null_safe_join_key(name)), ["_key"]
            ).drop("_key")
        return df.withColumn("feature_count", F.lit(self.feature_count))
