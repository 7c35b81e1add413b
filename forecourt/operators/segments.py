"""Channel segmentation by buying behaviour, and profiling for any grouping of channels."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators import kmeans
from forecourt.operators.channels import BEHAVIOUR_FEATURES, CHANNEL_KEYS
from forecourt.operators.kpis import revenue_shares
from forecourt.operators.scaling import Scaler
from forecourt.operators.silhouette import mean_silhouettes
from forecourt.runtime import checkpoint, collect_bounded, create_local_df
from forecourt.sources import filesystem

SEED = 42
DEFAULT_NUM_SEGMENTS = 3
CLUSTER_COUNTS = range(2, 8)

# Labels for up to three segments, in descending order of mean revenue.
VALUE_LABELS = ("High-Value", "Mid-Value", "Low-Value")

_REVENUE_FEATURE_INDEX = BEHAVIOUR_FEATURES.index("total_revenue")

# Convergence tolerance: summation order shifts a centroid by less than this; any reassignment shifts it by more.
_ROUNDING_NOISE = 1e-22


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler, plus cluster centroids and their labels in descending order of mean revenue."""

    scaler: Scaler
    centres: list[list[float]]
    labels: list[str]

    @classmethod
    def of(cls, scaler: Scaler, clustering: kmeans.Clustering | None) -> "SegmentModel":
        """Sort clusters by revenue and label them. With more than three, the labels are Segment 1, Segment 2, etc."""
        centres = [] if clustering is None else clustering.centres.tolist()
        centres.sort(key=lambda centre: (-centre[_REVENUE_FEATURE_INDEX], centre))
        numbered_labels = [f"Segment {number}" for number in range(1, len(centres) + 1)]
        labels = (
            numbered_labels
            if len(centres) > len(VALUE_LABELS)
            else list(VALUE_LABELS[: len(centres)])
        )
        return cls(scaler, centres, labels)

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add each channel's feature vector (``point``), nearest ``segment`` (zero-based) and ``segment_label``."""
        centres = np.array(self.centres).reshape(-1, len(BEHAVIOUR_FEATURES))
        points_df = features_df.withColumn("point", self.scaler.point())
        assigned_df = points_df.withColumn(
            "segment", kmeans.nearest_centre(centres)["cluster"]
        )
        return assigned_df.withColumn(
            "segment_label", F.get(F.lit(self.labels).cast("array<string>"), "segment")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a single JSON file."""
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model from a JSON file written by ``save``."""
        payload = json.loads(filesystem.read_text(spark, path))
        return cls(Scaler(**payload["scaler"]), payload["centres"], payload["labels"])


@dataclass(frozen=True)
class ChannelSpace:
    """Channel features with a standardised feature vector (``point``) for each channel."""

    points: DataFrame
    scaler: Scaler

    @classmethod
    def of(cls, features_df: DataFrame) -> "ChannelSpace":
        """Standardise a feature table. The input is scanned repeatedly, so it should be materialised."""
        scaler = Scaler.fit(features_df, BEHAVIOUR_FEATURES)
        return cls(features_df.withColumn("point", scaler.point()), scaler)

    def cluster(
        self, cluster_counts: Iterable[int] = CLUSTER_COUNTS, seed: int = SEED
    ) -> dict[int, kmeans.Clustering]:
        """Run k-means and return the best clustering found for each cluster count."""
        return kmeans.fit(self.points, CHANNEL_KEYS, cluster_counts, seed)

    def model(
        self,
        clusterings: Mapping[int, kmeans.Clustering],
        k: int = DEFAULT_NUM_SEGMENTS,
    ) -> SegmentModel:
        """Build a model with ``k`` segments, or fewer if there are not enough distinct channels."""
        return SegmentModel.of(
            self.scaler, clusterings.get(min(k, max(clusterings, default=0)))
        )

    def segment(self, k: int = DEFAULT_NUM_SEGMENTS, seed: int = SEED) -> SegmentModel:
        """Fit a model with ``k`` segments."""
        return self.model(self.cluster([k], seed), k)

    def sweep(
        self, clusterings: Mapping[int, kmeans.Clustering], seed: int = SEED
    ) -> DataFrame:
        """Return the inertia and mean silhouette score of each clustering; ``is_best`` flags the highest score.

        Trivial clusterings (a single cluster, or one cluster per distinct point) are uninformative and excluded.
        """
        num_distinct = (
            self.points.select("point")
            .distinct()
            .limit(max(clusterings, default=0) + 1)
            .count()
        )
        candidates = {
            f"k{k}": clustering
            for k, clustering in clusterings.items()
            if 1 < k < num_distinct
        }
        scores = {}
        if candidates:
            labels = [
                kmeans.nearest_centre(fit.centres)["cluster"].alias(name)
                for name, fit in candidates.items()
            ]
            labelled_df = checkpoint(
                self.points.select(*CHANNEL_KEYS, "point", *labels)
            )
            scores_df = mean_silhouettes(
                labelled_df,
                CHANNEL_KEYS,
                list(candidates),
                len(BEHAVIOUR_FEATURES),
                seed,
            )
            scores = dict(
                scores_df.groupBy("grouping")
                .agg(F.expr("sum(silhouette * members) / sum(members)"))
                .collect()
            )
        best_name = max(candidates, key=scores.get, default=None)
        rows = [
            (
                len(fit.centres),
                int(fit.sizes.sum()),
                fit.inertia,
                scores[name],
                name == best_name,
            )
            for name, fit in candidates.items()
        ]
        schema = (
            "k int, channels bigint, inertia double, silhouette double, is_best boolean"
        )
        return create_local_df(self.points.sparkSession, rows, schema)

    def refine(
        self, groups_df: DataFrame, label: str, max_groups: int = 1000
    ) -> tuple[DataFrame, kmeans.Clustering | None]:
        """Run k-means, initialised from the given groups' centroids, until the assignments converge.

        Returns each channel's ``old_group``, ``new_group`` and ``distance`` to its centroid, along with the
        final clustering. If no channel has a group, returns an empty DataFrame and None. Every task holds
        all centroids in memory, so having more than ``max_groups`` groups raises an error.
        """
        df = checkpoint(
            self.points.join(groups_df, list(CHANNEL_KEYS), "left").select(
                *CHANNEL_KEYS, label, "point"
            )
        )
        mean_vector = F.array(
            *[F.avg(F.col("point")[axis]) for axis in range(len(BEHAVIOUR_FEATURES))]
        )
        means_df = df.filter(F.isnotnull(label)).groupBy(label).agg(mean_vector)
        initial_centres = dict(sorted(collect_bounded(means_df, max_groups, "groups")))
        centres = np.array(list(initial_centres.values())).reshape(
            -1, len(BEHAVIOUR_FEATURES)
        )
        clustering = None
        if initial_centres:
            (clustering,) = kmeans.settle(df, [centres], tolerance=_ROUNDING_NOISE)
            centres = clustering.centres
        assigned_df = df.filter(F.lit(bool(initial_centres))).withColumn(
            "nearest", kmeans.nearest_centre(centres)
        )
        new_group = F.get(
            F.lit(list(initial_centres)).cast("array<string>"), "nearest.cluster"
        )
        columns = (
            F.col(label).alias("old_group"),
            new_group.alias("new_group"),
            "nearest.distance",
        )
        return assigned_df.select(*CHANNEL_KEYS, *columns), clustering


def profile(
    channels_df: DataFrame, label: str, expected_labels: Sequence[str] = ()
) -> DataFrame:
    """Return each group's channel count, feature means and rank by mean revenue (``position``).

    Any ``expected_labels`` with no channels still get a row, ranked last in the order given.
    """
    expected_df = create_local_df(
        channels_df.sparkSession,
        enumerate(expected_labels),
        f"listed int, {label} string",
    )
    grouped = channels_df.unionByName(expected_df, allowMissingColumns=True).groupBy(
        label
    )
    means = [F.avg(name).alias(name) for name in BEHAVIOUR_FEATURES]
    stats_df = grouped.agg(
        F.count("dealer").alias("channels"), F.max("listed").alias("listed"), *means
    )
    position = F.row_number().over(
        Window.orderBy(F.desc("total_revenue"), "listed", label)
    )
    return stats_df.select(
        label, position.alias("position"), "channels", *BEHAVIOUR_FEATURES
    )


def value_label(position_col: str) -> Column:
    """Map positions 1 to 3 to High-, Mid- and Low-Value, and later positions to null."""
    return F.try_element_at(F.lit(list(VALUE_LABELS)), position_col)


def fuel_shares(totals_df: DataFrame, channels_df: DataFrame, label: str) -> DataFrame:
    """Compute each group's revenue share by fuel type, given totals per channel and fuel type.

    Sales are pre-aggregated, so the join shuffles only a few rows per channel regardless of sales volume.
    """
    labelled_df = totals_df.filter("fuel_type IS NOT NULL").join(
        channels_df.select(*CHANNEL_KEYS, label), list(CHANNEL_KEYS)
    )
    sums = [F.sum(name).alias(name) for name in ("transactions", "revenue")]
    return revenue_shares(
        checkpoint(labelled_df.groupBy(label, "fuel_type").agg(*sums)),
        label,
        "fuel_type",
    )
