"""Segment channels into High, Mid and Low value, and evaluate the sales office's manually assigned groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators import channels, kpis
from forecourt.operators.channels import BEHAVIOUR_FEATURES, CHANNEL_KEYS
from forecourt.operators.joins import Lookup
from forecourt.operators.months import to_month_end, fill_missing_months
from forecourt.operators.pca import PrincipalAxes
from forecourt.operators.segments import (
    CLUSTER_COUNTS,
    SEED,
    DEFAULT_NUM_SEGMENTS,
    VALUE_LABELS,
    ChannelSpace,
    SegmentModel,
    fuel_shares,
    profile,
    value_label,
)
from forecourt.operators.silhouette import exact_silhouettes, mean_silhouettes
from forecourt.runtime import (
    checkpoint,
    run_in_parallel,
    new_staging_path,
    create_local_df,
    stage,
    staging_scope,
)
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.tables import read_table

MODEL_FILE = "segment_model.json"


def run_segmentation(
    sales: DataFrame,
    output_dir: str,
    k: int | None = DEFAULT_NUM_SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Segment the channels and return their features, segment and PCA coordinates.

    With ``k=None``, the number of segments is chosen by silhouette score. Writes the tables
    ``channel_features`` and ``segmented_channels``, the model, and the reports ``cluster_counts``,
    ``pca_axes``, ``segment_profile``, ``segment_fuel_share``, ``revenue_by_fuel`` and ``revenue_by_month``.
    """
    out = OutputFolder(sales.sparkSession, output_dir)
    with staging_scope(out.spark):
        totals = stage(channels.facet_and_month_totals(sales))
        facets = totals.filter(channels.HAS_CHANNEL_FILTER)
        return run_in_parallel(
            out.spark,
            lambda: _write_segments(facets, out, k, seed),
            lambda: _write_purchase_patterns(totals, out),
        )[0]


def _write_segments(
    facets: DataFrame, out: OutputFolder, k: int | None, seed: int
) -> DataFrame:
    space = ChannelSpace.of(
        out.table("channel_features", channels.features_from_facets(facets))
    )
    clusterings, pca = run_in_parallel(
        out.spark,
        lambda: space.cluster({*CLUSTER_COUNTS, k or DEFAULT_NUM_SEGMENTS}, seed),
        lambda: PrincipalAxes.fit(space.points, len(BEHAVIOUR_FEATURES)),
    )
    sweep_metrics = space.sweep(clusterings, seed)
    model = space.model(clusterings, k or _best_k(sweep_metrics))
    segmented = out.table(
        "segmented_channels", pca.project(model.assign(space.points)).drop("point")
    )
    run_in_parallel(
        out.spark,
        lambda: model.save(out.spark, out.path(MODEL_FILE)),
        lambda: out.report("cluster_counts", sweep_metrics),
        lambda: out.report("pca_axes", _build_pca_axes_table(out.spark, pca)),
        lambda: out.report(
            "segment_profile", profile(segmented, "segment_label"), "position"
        ),
        lambda: out.report(
            "segment_fuel_share",
            fuel_shares(facets, segmented, "segment_label"),
            "segment_label",
            "fuel_type",
        ),
    )
    return segmented


def _write_purchase_patterns(cube: DataFrame, out: OutputFolder) -> None:
    out.report(
        "revenue_by_fuel",
        kpis.roll_up(cube, "fuel_type"),
        F.desc("revenue"),
        "fuel_type",
    )
    out.report(
        "revenue_by_month",
        to_month_end(fill_missing_months(kpis.roll_up(cube, "month"))),
        "month_end",
    )


def _best_k(sweep_metrics: DataFrame) -> int:
    return next(
        (row.k for row in sweep_metrics.collect() if row.is_best), min(CLUSTER_COUNTS)
    )


def _build_pca_axes_table(spark: SparkSession, pca: PrincipalAxes) -> DataFrame:
    rows = [
        (component, feature, loading, variance_ratio)
        for component, (loadings, variance_ratio) in enumerate(
            zip(pca.loadings, pca.explained, strict=True), start=1
        )
        for feature, loading in zip(BEHAVIOUR_FEATURES, loadings, strict=True)
    ]
    return create_local_df(
        spark,
        rows,
        "component int, feature string, loading double, explained_variance_ratio double",
    )


def _load_channel_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return channels.compute_behaviour_features(
        read_table(spark, data_dir, "vehicle_sales")
    )


def _build_channel_space(spark: SparkSession, data_dir: str) -> ChannelSpace:
    return ChannelSpace.of(stage(_load_channel_behaviour(spark, data_dir)))


def _read_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "channel_groups").filter(
        "group_code IS NOT NULL"
    )


def _load_grouped_points(spark: SparkSession, data_dir: str) -> DataFrame:
    grouped_points = _build_channel_space(spark, data_dir).points.join(
        _read_channel_groups(spark, data_dir), list(CHANNEL_KEYS)
    )
    return checkpoint(grouped_points.select(*CHANNEL_KEYS, "group_code", "point"))


def channel_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's features, High, Mid or Low value segment, and PCA coordinates."""
    return run_segmentation(
        read_table(spark, data_dir, "vehicle_sales"),
        new_staging_path(spark, "segmentation"),
    )


def channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchasing features per channel: volume, frequency, price, discount, diversity and top fuel type."""
    features = channels.features(read_table(spark, data_dir, "vehicle_sales"))
    return OutputFolder.fresh(spark, "channel-features").table(
        "channel_features", features
    )


def scaled_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of each channel's clustering features and save the scaler for reuse on new data."""
    space = _build_channel_space(spark, data_dir)
    space.scaler.save(
        spark, OutputFolder.fresh(spark, "channel-scaling").path("scaling.json")
    )
    return space.points.select(
        *CHANNEL_KEYS,
        *[
            space.scaler.coordinate(name).alias(f"z_{name}")
            for name in BEHAVIOUR_FEATURES
        ],
    )


def channel_pca_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings and explained variance ratios of the first two principal components."""
    return _build_pca_axes_table(
        spark,
        PrincipalAxes.fit(
            _build_channel_space(spark, data_dir).points, len(BEHAVIOUR_FEATURES)
        ),
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k = 2 to 7, to help choose the number of segments."""
    space = _build_channel_space(spark, data_dir)
    return space.sweep(space.cluster())


def segments_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign channels to revenue-ranked segments, using the k with the best silhouette score."""
    space = _build_channel_space(spark, data_dir)
    clusterings = space.cluster()
    sweep_metrics = space.sweep(clusterings)
    OutputFolder.fresh(spark, "best-k").report("cluster_counts", sweep_metrics)
    model = space.model(clusterings, _best_k(sweep_metrics))
    return model.assign(space.points).selectExpr(
        *CHANNEL_KEYS,
        "total_revenue",
        f"{len(model.centres)} AS k",
        "segment + 1 AS segment_rank",
    )


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel count and mean behaviour features of each segment."""
    space = _build_channel_space(spark, data_dir)
    segment_profiles = profile(
        space.segment().assign(space.points), "segment_label", VALUE_LABELS
    )
    return OutputFolder.fresh(spark, "segment-profile").report(
        "segment_profile", segment_profiles, "position"
    )


def segment_fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's revenue share by fuel type, along with each fuel type's total revenue."""
    facets = stage(
        channels.facet_totals(
            read_table(spark, data_dir, "vehicle_sales"), brands=False
        )
    )
    space = ChannelSpace.of(
        stage(
            channels.features_from_facets(facets).select(
                *CHANNEL_KEYS, *BEHAVIOUR_FEATURES
            )
        )
    )
    shares = fuel_shares(
        facets, space.segment().assign(space.points), "segment_label"
    ).drop("transactions")
    return shares.withColumn(
        "fuel_revenue", F.sum("revenue").over(Window.partitionBy("fuel_type"))
    )


def sales_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its channel's segment label, dropping unmatched sales."""
    space = _build_channel_space(spark, data_dir)
    segment_lookup = Lookup.of(
        space.segment().assign(space.points).select(*CHANNEL_KEYS, "segment_label")
    )
    sales = read_table(spark, data_dir, "vehicle_sales")
    labelled_sales = segment_lookup.attach(
        sales.select("sale_id", "sale_date", *CHANNEL_KEYS, "fuel_type", "revenue"),
        CHANNEL_KEYS,
        "inner",
    )
    return OutputFolder.fresh(spark, "tagged-sales").table("sales", labelled_sales)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's segment by year, using a saved model fitted on the first year."""
    dated_sales = read_table(spark, data_dir, "vehicle_sales").filter(
        "sale_date IS NOT NULL"
    )
    keys = (*CHANNEL_KEYS, "sale_year")
    yearly_features = stage(
        channels.compute_behaviour_features(
            dated_sales.withColumn("sale_year", F.year("sale_date")), keys
        )
    )
    first_year_features = yearly_features.filter(
        F.col("sale_year") == yearly_features.agg(F.min("sale_year")).first()[0]
    )

    model_path = OutputFolder.fresh(spark, "segment-migration").path(MODEL_FILE)
    ChannelSpace.of(first_year_features).segment().save(spark, model_path)
    yearly_segments = SegmentModel.load(spark, model_path).assign(yearly_features)

    previous_year_window = (
        Window.partitionBy(*CHANNEL_KEYS).orderBy("sale_year").rangeBetween(-1, -1)
    )
    previous_label = (
        F.first("segment_label").over(previous_year_window).alias("previous_label")
    )
    return yearly_segments.select(
        *keys, "total_revenue", "segment_label", previous_label
    )


def discount_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress channel revenue on average discount for each region."""
    return channels.fit_discount_response(_load_channel_behaviour(spark, data_dir))


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manual group's mean features and label it High, Mid or Low value by mean revenue."""
    group_profiles = profile(
        _load_channel_behaviour(spark, data_dir).join(
            _read_channel_groups(spark, data_dir), list(CHANNEL_KEYS)
        ),
        "group_code",
    )
    return group_profiles.select(
        "group_code",
        "position",
        value_label("position").alias("value_label"),
        "channels",
        *BEHAVIOUR_FEATURES,
    )


def group_fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manual group's revenue share by fuel type."""
    fuel_totals = kpis.totals(
        read_table(spark, data_dir, "vehicle_sales"), *CHANNEL_KEYS, "fuel_type"
    )
    return fuel_shares(fuel_totals, _read_channel_groups(spark, data_dir), "group_code")


def channel_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's exact silhouette score for its manual group, and find the nearest other group."""
    return exact_silhouettes(
        _load_grouped_points(spark, data_dir), CHANNEL_KEYS, "group_code"
    )


def group_silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each manual group's mean silhouette score in time linear in the number of channels."""
    silhouettes = mean_silhouettes(
        _load_grouped_points(spark, data_dir),
        CHANNEL_KEYS,
        ["group_code"],
        len(BEHAVIOUR_FEATURES),
        SEED,
    )
    return silhouettes.selectExpr(
        "label AS group_code", "members AS channels", "silhouette"
    )


def refine_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the manual groups with k-means, also assigning channels that had no group."""
    assignments, clustering = _build_channel_space(spark, data_dir).refine(
        _read_channel_groups(spark, data_dir), "group_code"
    )
    convergence_rows = (
        [] if clustering is None else [(clustering.iterations, clustering.inertia)]
    )
    convergence = create_local_df(
        spark, convergence_rows, "iterations int, inertia double"
    )
    OutputFolder.fresh(spark, "refined-groups").report("convergence", convergence)
    return assignments
