"""Test clustering, PCA and silhouette scores against brute-force NumPy implementations."""

import re
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from forecourt.operators import kmeans, silhouette
from forecourt.operators.channels import BEHAVIOUR_FEATURES, CHANNEL_KEYS, features
from forecourt.operators.segments import VALUE_LABELS, SegmentModel
from forecourt.plans import segmentation
from forecourt.plans.segmentation_sql import CHANNEL_FEATURES
from forecourt.runtime import checkpoint, create_local_df
from forecourt.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    connect,
    physical_plan,
    read_report,
    make_sales_df,
)

KEYS = list(CHANNEL_KEYS)
FEATURES = list(BEHAVIOUR_FEATURES)


def query_to_pandas(data_dir, statement):
    relation = connect(data_dir).sql(statement)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def standardise_features(channels, reference=None):
    reference = (channels if reference is None else reference)[FEATURES].astype(float)
    scaled = (channels[FEATURES].astype(float) - reference.mean()) / reference.std(
        ddof=0
    ).replace(0, np.nan)
    return scaled.fillna(0).to_numpy()


def pairwise_distances(left, right):
    return np.sqrt(
        sum(
            (left[:, None, axis] - right[None, :, axis]) ** 2
            for axis in range(left.shape[1])
        )
    )


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def run_lloyd(points, centroids):
    previous_labels = None
    while not np.array_equal(
        labels := pairwise_distances(points, centroids).argmin(axis=1), previous_labels
    ):
        centroids = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else c
                for n, c in enumerate(centroids)
            ]
        )
        previous_labels = labels
    return labels, centroids


def find_min_inertia(points, k):
    rng = np.random.default_rng(0)
    return min(
        compute_inertia(
            points, run_lloyd(points, rng.choice(points, k, replace=False))[0]
        )
        for _ in range(300)
    )


def compute_silhouettes(points, labels):
    """Return each point's silhouette score and the label of its nearest neighbouring cluster."""
    names, cluster_idx = np.unique(labels, return_inverse=True)
    membership = np.eye(len(names))[cluster_idx]
    sums = pairwise_distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    a = (sums * membership).sum(axis=1) / np.maximum(sizes[cluster_idx] - 1, 1)
    inter_dists = np.where(membership, np.inf, sums / sizes)
    b = inter_dists.min(axis=1)
    return (
        np.where(
            sizes[cluster_idx] > 1, (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0
        ),
        names[inter_dists.argmin(axis=1)],
    )


def make_points_df(spark, points, labels):
    rows = zip(
        range(len(points)),
        np.asarray(points, float).tolist(),
        map(str, labels),
        strict=True,
    )
    return checkpoint(
        create_local_df(spark, rows, "id int, point array<double>, label string")
    )


@pytest.fixture(scope="module")
def channels(odd_dir):
    return query_to_pandas(
        odd_dir,
        f"SELECT * FROM ({CHANNEL_FEATURES}) LEFT JOIN channel_groups USING (dealer, region)",
    )


def align_to_channels(result, channels):
    result_pdf = result.toPandas()
    assert len(result_pdf) == len(channels)
    return channels[KEYS].merge(result_pdf, on=KEYS, validate="one_to_one")


@pytest.fixture(scope="module")
def job_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("segments")


@pytest.fixture(scope="module")
def segmented(spark, odd_dir, job_dir, channels):
    return align_to_channels(
        segmentation.run_segmentation(
            read_table(spark, odd_dir, "vehicle_sales"), job_dir
        ),
        channels,
    )


def test_segments_converge_with_low_inertia_and_are_labelled_by_revenue(
    segmented, channels
):
    points = standardise_features(channels)
    labels = segmented.segment.to_numpy()
    assert compute_inertia(points, labels) <= 1.05 * find_min_inertia(points, 3)
    assert np.array_equal(
        pairwise_distances(points, compute_centroids(points, labels)).argmin(axis=1),
        labels,
    )
    by_revenue = (
        segmented.groupby("segment_label")
        .total_revenue.mean()
        .sort_values(ascending=False)
    )
    assert tuple(by_revenue.index) == VALUE_LABELS


def test_projection_matches_first_two_principal_components(
    spark, odd_dir, segmented, channels
):
    points = standardise_features(channels)
    _, singular_values, axes = np.linalg.svd(points)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    assert segmented[["pc1", "pc2"]].to_numpy() == pytest.approx(
        points @ axes.T, abs=1e-9
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (n + 1, name, float(axes[n, i]), float(variance_ratios[n]))
        for n in (0, 1)
        for i, name in enumerate(BEHAVIOUR_FEATURES)
    ]
    assert_same_rows(segmentation.channel_pca_axes(spark, odd_dir), expected)


def test_job_writes_reports_and_saved_model_reproduces_segments(
    spark, odd_dir, job_dir, segmented, channels
):
    model = SegmentModel.load(spark, f"{job_dir}/{segmentation.MODEL_FILE}")
    reassigned_df = model.assign(features(read_table(spark, odd_dir, "vehicle_sales")))
    assert list(align_to_channels(reassigned_df, channels).segment_label) == list(
        segmented.segment_label
    )
    row_counts = {
        "cluster_counts": 6,
        "pca_axes": 14,
        "segment_profile": 3,
        "segment_fuel_share": 15,
        "revenue_by_fuel": 5,
    }
    assert {
        name: read_report(spark, job_dir, name).count() for name in row_counts
    } == row_counts
    assert read_report(spark, job_dir, "revenue_by_month").count() == 66


def test_segment_reports_use_consistent_assignments(spark, odd_dir, segmented):
    groups = segmented.groupby("segment_label")
    means = groups[FEATURES].mean()
    sizes = groups.size().to_dict()
    expected = [
        (name, n, sizes[name], *means.loc[name].tolist())
        for n, name in enumerate(VALUE_LABELS, 1)
    ]
    assert_same_rows(segmentation.segment_profile(spark, odd_dir), expected)

    labels = segmented.set_index(KEYS).segment_label.to_dict()
    sales = connect(odd_dir).sql(
        "SELECT sale_id, sale_date, dealer, region, fuel_type, revenue FROM vehicle_sales"
    )
    labelled_sales = [
        (*sale, labels[sale[2:4]]) for sale in sales.fetchall() if sale[2:4] in labels
    ]
    assert_same_rows(segmentation.sales_with_segment(spark, odd_dir), labelled_sales)

    revenue = pd.DataFrame(labelled_sales).pivot_table(
        values=5, index=6, columns=4, aggfunc="sum", fill_value=0
    )
    expected = [
        (
            label,
            fuel,
            int(amount),
            100 * float(amount / row.sum()) if row.sum() else None,
            int(revenue[fuel].sum()),
        )
        for label, row in revenue.iterrows()
        for fuel, amount in row.items()
    ]
    assert_same_rows(segmentation.segment_fuel_share(spark, odd_dir), expected)


def test_k_sweep_finds_low_inertia_and_selects_best_silhouette(
    spark, odd_dir, channels
):
    points = standardise_features(channels)
    sweep = segmentation.cluster_count_sweep(spark, odd_dir).collect()
    assert [(row.k, row.channels) for row in sweep] == [
        (k, len(points)) for k in range(2, 8)
    ]
    assert all(row.inertia <= 1.15 * find_min_inertia(points, row.k) for row in sweep)
    (best,) = [row for row in sweep if row.is_best]
    assert best.silhouette == max(row.silhouette for row in sweep)

    best_segments = align_to_channels(
        segmentation.segments_best_k(spark, odd_dir), channels
    )
    ranks = best_segments.segment_rank.to_numpy()
    assert set(best_segments.k) == {best.k} and set(ranks) == set(range(1, best.k + 1))
    assert (
        best_segments.groupby("segment_rank")
        .total_revenue.mean()
        .is_monotonic_decreasing
    )
    assert (
        compute_inertia(points, ranks),
        compute_silhouettes(points, ranks)[0].mean(),
    ) == pytest.approx(best[2:4])


def test_later_years_are_assigned_to_first_year_centroids(spark, sample_dir):
    def load_year_features(year):
        sales_cte = f"WITH vehicle_sales AS (FROM main.vehicle_sales WHERE year(sale_date) = {year})"
        return query_to_pandas(sample_dir, f"{sales_cte} {CHANNEL_FEATURES}")

    migration_df = segmentation.segment_migration(spark, sample_dir)
    baseline, previous_labels = load_year_features(2023), {}
    baseline_labels = align_to_channels(
        migration_df.where("sale_year = 2023"), baseline
    ).segment_label.to_numpy()
    centroids = compute_centroids(standardise_features(baseline), baseline_labels)
    for year in range(2023, 2027):
        channels = load_year_features(year)
        actual = align_to_channels(
            migration_df.where(f"sale_year = {year}"), channels
        ).set_index(KEYS)
        nearest = pairwise_distances(
            standardise_features(channels, baseline), centroids
        ).argmin(axis=1)
        assert list(actual.segment_label) == list(np.unique(baseline_labels)[nearest])
        assert list(actual.previous_label) == [
            previous_labels.get(channel) for channel in actual.index
        ]
        previous_labels = actual.segment_label.to_dict()


def test_refinement_runs_lloyd_from_group_centroids(spark, odd_dir, channels):
    points = standardise_features(channels)
    has_group = channels.group_code.notna().to_numpy()
    codes = channels.group_code.to_numpy()
    labels, centroids = run_lloyd(
        points, compute_centroids(points[has_group], codes[has_group])
    )
    actual = align_to_channels(
        segmentation.refine_channel_groups(spark, odd_dir), channels
    )
    assert list(actual.old_group) == list(codes)
    assert list(actual.new_group) == list(np.unique(codes[has_group])[labels])
    assert actual.distance.to_numpy() == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
    )


def test_empty_cluster_keeps_its_centroid_and_ties_use_lowest_index(spark):
    points_df = make_points_df(spark, [[-1], [1], [5], [7]], "aaaa")
    (clustering,) = kmeans.settle(points_df, [np.array([[0.0], [0.0], [5.0], [100.0]])])
    assert clustering.centres.ravel().tolist() == [0, 0, 6, 100]
    assert (clustering.sizes.tolist(), clustering.inertia, clustering.iterations) == (
        [2, 0, 2, 0],
        4,
        2,
    )


def test_silhouettes_of_manually_assigned_groups(spark, odd_dir, channels):
    grouped = channels[channels.group_code.notna()]
    scores, nearest = compute_silhouettes(
        standardise_features(grouped, channels), grouped.group_code.to_numpy()
    )
    actual = align_to_channels(segmentation.channel_silhouette(spark, odd_dir), grouped)
    assert actual.silhouette.to_numpy() == pytest.approx(scores, abs=1e-9)
    assert list(actual.nearest_group) == list(nearest)
    means = [
        (code, len(group), float(group.silhouette.mean()))
        for code, group in actual.groupby("group_code")
    ]
    assert_same_rows(segmentation.group_silhouette_estimate(spark, odd_dir), means)


def test_exact_silhouettes_aggregate_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "MAX_BLOCK_POINTS", 2)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 3))
    labels = rng.choice(list("aaabc"), 30)
    actual = (
        silhouette.exact_silhouettes(
            make_points_df(spark, points, labels), ["id"], "label"
        )
        .orderBy("id")
        .toPandas()
    )
    assert actual.silhouette.to_numpy() == pytest.approx(
        compute_silhouettes(points, labels)[0], abs=1e-9
    )


def test_silhouette_estimate_plan_is_independent_of_group_count(spark):
    points = np.random.default_rng(1).normal(size=(1500, 3))
    plans = []
    for num_groups in (3, 200):
        labels = np.argsort(np.argsort(points[:, 0])) * num_groups // len(points)
        estimate_df = silhouette.mean_silhouettes(
            make_points_df(spark, points, labels), ["id"], ["label"], 3, seed=1
        )
        plans.append(
            re.findall(r"^\(\d+\) (\w+)", physical_plan(estimate_df), re.MULTILINE)
        )
        exact, _ = compute_silhouettes(points, labels)
        group_scores = [exact[labels == label] for label in range(num_groups)]
        expected = [
            ("label", str(label), len(scores), float(scores.mean()))
            for label, scores in enumerate(group_scores)
        ]
        assert_same_rows(estimate_df, expected)
    assert plans[0] == plans[1]


@pytest.mark.parametrize(
    "labels, expected",
    [
        ("aaaa", [(None, None)] * 4),
        ("aacb", [("b", 0.0), ("b", 0.0), ("a", 0.0), ("a", 0.0)]),
    ],
    ids=["one group", "coinciding groups"],
)
def test_silhouettes_of_identical_points(spark, labels, expected):
    points_df = make_points_df(spark, [[0.1, 77.7]] * 4, labels)
    exact_df = silhouette.exact_silhouettes(points_df, ["id"], "label")
    assert_same_rows(exact_df.select("nearest_group", "silhouette"), expected)
    means_df = silhouette.mean_silhouettes(points_df, ["id"], ["label"], 2, seed=1)
    assert {row.silhouette for row in means_df.collect()} == {expected[0][1]}


@pytest.fixture(scope="module")
def crowd():
    """Return standardised points and their labels for two overlapping clusters and three extreme outliers."""
    rng = np.random.default_rng(2)
    labels = np.repeat([0, 1, 2], [3500, 2500, 3])
    points = (
        rng.normal(size=(len(labels), 4))
        + np.array([[0, 0, 0, 0], [3, 3, 0, 0], [0, 0, 150, 150]])[labels]
    )
    return (points - points.mean(axis=0)) / points.std(axis=0), labels


def test_estimated_silhouettes_of_large_groups(spark, crowd):
    points, true_labels = crowd
    labels = np.where(
        np.random.default_rng(3).random(len(true_labels)) < 0.25, 2, true_labels % 2
    )
    exact, _ = compute_silhouettes(points, labels)
    estimate_df = silhouette.mean_silhouettes(
        make_points_df(spark, points, labels), ["id"], ["label"], 4, seed=1
    )
    expected = [
        ("label", str(n), int((labels == n).sum()), float(exact[labels == n].mean()))
        for n in range(3)
    ]
    assert_same_rows(estimate_df, expected, tolerance=0.01)


def test_seeding_finds_outlier_cluster_and_every_start_converges_on_full_dataset(
    spark, crowd
):
    base_points, true_labels = crowd
    indices = np.concatenate(
        [np.tile(np.flatnonzero(true_labels < 2), 5), np.flatnonzero(true_labels == 2)]
    )
    points = base_points[indices] + np.random.default_rng(4).normal(
        0, 0.05, (len(indices), 4)
    )
    true_labels = true_labels[indices]
    labels, _ = run_lloyd(points, compute_centroids(points, true_labels))
    points_df = make_points_df(spark, points, true_labels)
    with mock.patch.object(kmeans, "settle", wraps=kmeans.settle) as settle_spy:
        clustering = kmeans.fit(points_df, ["id"], [3], seed=1)[3]
    assert len(settle_spy.call_args.args[1]) == kmeans.NUM_STARTS
    assert (clustering.sizes.min(), clustering.sizes.sum()) == (3, 30_003)
    assert clustering.inertia == pytest.approx(
        compute_inertia(points, labels), rel=1e-5
    )
    assert kmeans.fit(points_df.repartition(3), ["id"], [2, 3], seed=1)[
        3
    ].inertia == pytest.approx(clustering.inertia)


def test_fewer_distinct_channels_than_segments(spark, tmp_path):
    revenues = {"a": 5, "b": 5, "c": 9}
    rows = [
        dict(dealer=name, region="r", fuel_type="CNG", revenue=revenue)
        for name, revenue in revenues.items()
    ]
    actual_df = segmentation.run_segmentation(
        make_sales_df(spark, rows), tmp_path, k=None
    ).select("dealer", "segment_label")
    assert_same_rows(
        actual_df, [("a", "Mid-Value"), ("b", "Mid-Value"), ("c", "High-Value")]
    )
