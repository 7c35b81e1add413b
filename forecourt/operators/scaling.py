"""Feature standardisation, with fitted statistics that can be saved and applied to new data."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.measures import has_multiple_values
from forecourt.sources import filesystem


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation. Constant features have a standard deviation of 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of every column in a single pass, ignoring nulls."""
        moments = [
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in columns
        ]
        stats = dict(zip(columns, df.agg(*moments).first(), strict=True))
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in stats.items()},
            deviations={name: stddev or 0.0 for name, (_, stddev) in stats.items()},
        )

    def z_score(self, name: str) -> Column:
        """Return the feature's z-score. Nulls are preserved, and constant features are centred but not scaled."""
        return (F.col(name) - self.means[name]) / (self.deviations[name] or 1.0)

    def coordinate(self, name: str) -> Column:
        """Return the z-score for distance calculations, with nulls and constant features mapped to 0."""
        return (
            F.coalesce(self.z_score(name), F.lit(0.0))
            if self.deviations[name]
            else F.lit(0.0)
        )

    def point(self) -> Column:
        """Return the standardised feature vector as an array column."""
        return F.array(*map(self.coordinate, self.means))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler to a single JSON file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler from a JSON file written by ``save``."""
        return cls(**json.loads(filesystem.read_text(spark, path)))
