"""Tests for the operators and runtime helpers that distribute large and skewed data across tasks."""

import pickle
import random
import re
import subprocess
import sys
from functools import partial
from itertools import zip_longest
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from forecourt import runtime
from forecourt.operators import joins, quality, quantiles
from forecourt.operators.encoding import ModelInputs
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import group_medians, with_row_number
from forecourt.operators.quantiles import exact_quantiles
from forecourt.runtime import RowLimitExceededError, collect_bounded, create_local_df
from forecourt.sources import filesystem
from forecourt.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.randint(0, 30), row_id) for row_id in range(2000)
    ]
    df = create_local_df(spark, rows, "team string, points int, id int")
    expected = [
        (*row, row_number)
        for team in "abc"
        for row_number, row in enumerate(
            sorted((r for r in rows if r[0] == team), key=lambda r: (-r[1], r[2])),
            start=1,
        )
    ]
    assert_same_rows(
        with_row_number(df, [F.desc("points"), "id"], by=["team"]), expected
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(4)
    return {
        "spread": [rng.gauss(0, 1e6) for _ in range(1500)],
        "lopsided": [5.0] * 700 + [float(rng.randint(-9, 9)) for _ in range(700)],
        "crowded": [1e15 + offset for offset in range(500)] + [-1e300, 1e300, 1.001e15],
        "tiny": [2.0**-exponent for exponent in range(200)],
        "single": [-3.0],
        **{
            f"small{size}": [rng.random() for _ in range(size)] for size in range(2, 12)
        },
    }


def test_group_medians_are_exact_across_partitions(spark, samples, many_partitions):
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ] + [("void", None)]
    medians_df = group_medians(
        create_local_df(spark, rows, "name string, x double"), ["x"], by=["name"]
    )
    assert {row.name: row.median for row in medians_df.collect()} == {
        name: np.median(x) for name, x in samples.items()
    }


def test_median_interpolates_across_partition_boundary(spark, many_partitions):
    assert group_medians(spark.range(8), ["id"], by=[]).first().median == 3.5


@pytest.mark.parametrize("buckets", [4096, 50])
def test_quantiles_are_exact_regardless_of_distribution(
    spark, samples, monkeypatch, buckets
):
    monkeypatch.setattr(quantiles, "BUCKETS", buckets)
    columns = samples | {"void": [float("nan")]}
    df = create_local_df(
        spark,
        zip_longest(*columns.values()),
        ", ".join(f"{name} double" for name in columns),
    )
    actual = exact_quantiles(df, list(columns), [0, 0.25, 0.5, 1])
    assert set(actual) == set(samples)
    for name, values in samples.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 1]), rel=1e-15, abs=0
        )


def test_quantiles_handle_infinite_and_extreme_values(spark):
    df = create_local_df(
        spark,
        [[-np.inf], [-1.7e308], [0.0], [-0.0], [5e-324], [1.7e308], [np.inf]],
        "x double",
    )
    assert exact_quantiles(df, ["x"], [0, 0.5, 4 / 6, 1]) == {
        "x": [-np.inf, 0.0, 5e-324, np.inf]
    }


@pytest.fixture
def lopsided_facts(spark):
    """Return a skewed fact table: a third of the rows share one hot key and another third have a null key."""
    return spark.range(6000, numPartitions=40).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_above_broadcast_threshold_salts_hot_keys(
    spark, lopsided_facts, many_partitions, monkeypatch, how
):
    labels_df = spark.range(40).selectExpr("id AS key", "concat('label ', id) AS label")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    lookup = Lookup.of(labels_df)
    joined_df = lookup.attach(lopsided_facts, ["key"], how)

    assert not lookup.fits_broadcast
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert_same_rows(joined_df, lopsided_facts.join(labels_df, "key", how))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 1500


def test_small_subset_of_large_lookup_fits_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup = Lookup.of(spark.range(1000))
    assert [
        lookup.part(F.col("id") < limit, "id").fits_broadcast for limit in (10, 900)
    ] == [True, False]


def test_small_lookup_is_broadcast_without_shuffling_facts(spark, lopsided_facts):
    plan = physical_plan(
        Lookup.of(spark.range(40).selectExpr("id AS key", "1 AS x")).attach(
            lopsided_facts, ["key"]
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(RowLimitExceededError):
        collect_bounded(spark.range(6), 5, "rows")


def test_staged_tables_use_checkpoint_dir_and_are_removed_per_session(spark):
    other_session = spark.newSession()
    retained_file, removed_file = (
        runtime.stage(session.range(1)).inputFiles()[0]
        for session in (spark, other_session)
    )
    runtime.remove_staged_tables(other_session)
    assert spark.conf.get("spark.checkpoint.dir") in retained_file
    assert (
        filesystem.exists(spark, retained_file),
        filesystem.exists(spark, removed_file),
    ) == (True, False)


def test_staging_scope_removes_intermediates_and_promotes_result_to_parent_scope(spark):
    with runtime.staging_scope(spark):
        with runtime.staging_scope(spark):
            staging_actions = [
                partial(runtime.stage, spark.range(1), result=is_result)
                for is_result in (False, True)
            ]
            staged_dfs = runtime.run_in_parallel(spark, *staging_actions)
            files = [df.inputFiles()[0] for df in staged_dfs]
        assert [filesystem.exists(spark, file) for file in files] == [False, True]
    assert not filesystem.exists(spark, files[1])


def test_collect_bounded_preserves_parallelism(spark):
    task_ids_df = spark.range(6, numPartitions=6).mapInArrow(
        lambda _: [pa.record_batch({"task": [TaskContext.get().taskAttemptId()]})],
        "task long",
    )
    assert len(set(collect_bounded(task_ids_df, 6, "tasks"))) == 6


def test_quality_snapshot_does_not_shuffle_full_rows(spark, odd_dir):
    plan = physical_plan(
        quality.compute_quality_snapshot(read_table(spark, odd_dir, "dealer_stock_raw"))
    )
    exchanges = [
        node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert exchanges and not any("remarks#" in node for node in exchanges)


@pytest.fixture
def many_ids(spark, monkeypatch):
    """Return far more keys than the per-task limit; one row makes up a third of the data and some IDs have variants."""
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 500)
    sale_ids = [f"S{i}" for i in range(3900)] + [f" s{i}" for i in range(60)]
    rows = (
        [(sale_id, "Avrento") for sale_id in sale_ids]
        + [("S0", "avrento")] * 2000
        + [(None, None)] * 40
    )
    return runtime.checkpoint(
        create_local_df(spark, rows, "sale_id string, brand string")
    )


def test_quality_snapshot_scales_partitions_with_key_count(many_ids):
    plan = physical_plan(quality.compute_quality_snapshot(many_ids))
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert sorted(map(int, partition_counts)) == [12, 24]
    text_metrics_df = quality._compute_text_metrics(
        many_ids.withColumn(quality.OCCURRENCE_COUNT_COL, F.lit(1)),
        6000,
        many_ids.columns,
    )
    for aggregated_df in (
        text_metrics_df,
        quality._distinct_rows(many_ids, 6000, many_ids.columns, ()),
    ):
        assert (
            max(
                key_count
                for _, key_count in aggregated_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            <= 500
        )


def test_quality_snapshot_counts_are_exact_across_partitions(many_ids):
    assert_same_rows(
        quality.compute_quality_snapshot(many_ids),
        [(6000, 2, 80, 0.67, 2038, 179, 64.1)],
    )
    by_brand_df = quality.compute_quality_snapshot(many_ids, ["brand"]).select(
        "brand", "duplicate_rows", "inconsistent_text"
    )
    assert_same_rows(
        by_brand_df, [("Avrento", 0, 180), ("avrento", 1999, 0), (None, 39, 0)]
    )
    expected = [
        ("sale_id", 5960, 60, 119, 179, 3960, 3900),
        ("brand", 5960, 0, 0, 0, 2, 1),
    ]
    assert_same_rows(quality.profile_text_inconsistency(many_ids), expected)


def test_preaggregates_frequent_rows_before_shuffle(many_ids):
    preaggregated_df = quality._preaggregate_frequent_rows(
        many_ids.withColumn(quality.OCCURRENCE_COUNT_COL, F.lit(1)), 6000
    )
    assert_same_rows(
        preaggregated_df.filter("brand = 'avrento'"), [("S0", "avrento", 2000)]
    )


def test_broadcast_object_deserializes_without_library_installed(tmp_path):
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer).texts[-1], 'forecourt' in sys.modules)"
    payload = runtime.broadcast(session, ModelInputs())
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=payload, cwd=tmp_path
        )
        == b"dealer False\n"
    )


def test_staging_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_staging_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_in_parallel_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, lambda: 1, lambda: 1 / 0)
