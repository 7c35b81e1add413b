"""Test that stored sales are the same regardless of feed batching, replays or interrupted runs."""

import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from forecourt.plans import maintenance, maintenance_sql
from forecourt.plans.maintenance import (
    run_month_refresh,
    run_upsert,
    open_month_partitions,
)
from forecourt.sources.partition_folders import PartitionedTable
from forecourt.sources.schemas import SALES_COLUMNS
from forecourt.sources.store import VersionedStore
from forecourt.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    make_sales_df,
)


def test_upsert_handles_late_and_replayed_batches(spark, odd_dir, tmp_path):
    sales = read_table(spark, odd_dir, "vehicle_sales")
    feed = read_table(spark, odd_dir, "sale_feed")
    for batch in (
        feed.filter("day(sent_at) > 10"),
        feed.filter("day(sent_at) = 10"),
        feed,
    ):
        merged = run_upsert(sales, batch, tmp_path)
    assert_matches_sql(
        merged.select(*SALES_COLUMNS, "feed_id", "change_kind"),
        maintenance_sql.MERGED_SALES,
        odd_dir,
    )


def message(spark, feed_id, **sale_fields):
    return make_sales_df(
        spark,
        [dict(feed_id=feed_id, sent_at=datetime(2026, 7, feed_id), **sale_fields)],
        "sale_feed",
    )


def test_reverted_correction_marks_sale_unchanged(spark, tmp_path):
    sales = make_sales_df(spark, [dict(sale_id="a", revenue=5)] * 2)
    assert (
        run_upsert(sales, message(spark, 1, sale_id="a"), tmp_path).first().change_kind
        == "updated"
    )
    assert (
        run_upsert(sales, message(spark, 2, sale_id="a", revenue=5), tmp_path)
        .first()
        .change_kind
        == "unchanged"
    )


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    sales = make_sales_df(spark, [dict(sale_id="a", revenue=5)])
    run_upsert(sales, message(spark, 1, sale_id="b", revenue=6), tmp_path)
    correction = message(spark, 2, sale_id="a", units_sold=0).repartition(2)
    failing_batch = correction.selectExpr(
        "* EXCEPT (revenue)", "1 div units_sold AS revenue"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_upsert(sales, failing_batch, tmp_path)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("sale_id", "revenue"),
        [("a", 5), ("b", 6)],
    )


def list_data_files(root):
    return {file.relative_to(root) for file in Path(root).glob("*/*.parquet")}


def stop(*_):
    raise InterruptedError


def test_incremental_upsert_does_not_read_or_rewrite_unaffected_buckets(
    spark, tmp_path
):
    sales = make_sales_df(spark, [dict(sale_id=f"s{i}", revenue=1) for i in range(80)])
    run_upsert(
        sales, message(spark, 1, sale_id="s1", revenue=2), tmp_path, bucket_rows=10
    )
    target_bucket = (
        spark.read.parquet(str(tmp_path)).filter("sale_id = 's2'").first().id_bucket
    )
    unaffected_files = [
        file
        for file in list_data_files(tmp_path)
        if file.parts[0] != f"id_bucket={target_bucket}"
    ]
    backups = {file: (tmp_path / file).read_bytes() for file in unaffected_files}
    # Corrupt these files so the upsert fails if it reads any of them.
    for file, content in backups.items():
        (tmp_path / file).write_bytes(bytes(len(content)))
    merged = run_upsert(sales, message(spark, 2, sale_id="s2", revenue=3), tmp_path)
    assert len(backups) == 8 and set(backups) < list_data_files(tmp_path)
    for file, content in backups.items():
        (tmp_path / file).write_bytes(content)
    assert merged.selectExpr("count(*)", "sum(revenue)").first() == (80, 83)
    assert not list(tmp_path.glob("_journal/**/*.parquet"))


@pytest.fixture
def folders(spark, tmp_path):
    sale_dates = {
        "a": date(2026, 1, 5),
        "b": date(2026, 2, 5),
        "c": date(2026, 3, 5),
        "d": None,
    }
    sales = [
        dict(sale_id=sale_id, sale_date=sale_date, revenue=10)
        for sale_id, sale_date in sale_dates.items()
    ]
    return open_month_partitions(make_sales_df(spark, sales * 2), tmp_path)


EXPECTED_AFTER_PARTITION_MOVE = [
    ("a", "2026-02", 7),
    ("b", "2026-02", 10),
    ("c", "2026-03", 10),
    ("d", "unknown", 10),
]


def read_parquet_directly(table):
    return table.spark.read.parquet(table.root).select(
        "sale_id", "sale_month", "revenue"
    )


def test_refresh_rewrites_only_source_and_destination_partitions(spark, folders):
    files_before = list_data_files(folders.root)
    update = message(spark, 2, sale_id="a", sale_date=date(2026, 2, 1), revenue=7)
    assert_same_rows(
        run_month_refresh(folders, update),
        [
            ("2026-01", 1, 0, 10, 0, True),
            ("2026-02", 1, 2, 10, 17, True),
            ("2026-03", 1, 1, 10, 10, False),
            ("unknown", 1, 1, 10, 10, False),
        ],
    )
    assert {file.parts[0] for file in files_before & list_data_files(folders.root)} == {
        "sale_month=2026-03",
        "sale_month=unknown",
    }
    assert_same_rows(read_parquet_directly(folders), EXPECTED_AFTER_PARTITION_MOVE)

    snapshot = folders.read().collect()
    run_month_refresh(folders, update)
    run_month_refresh(
        folders, message(spark, 1, sale_id="a", sale_date=date(2026, 3, 1), revenue=99)
    )
    assert_same_rows(read_parquet_directly(folders), EXPECTED_AFTER_PARTITION_MOVE)
    assert_same_rows(folders.read(), snapshot)


def test_refresh_interrupted_before_commit_leaves_table_unchanged(
    spark, folders, monkeypatch
):
    snapshot = folders.read().collect()
    monkeypatch.setattr(VersionedStore, "commit", stop)
    with pytest.raises(InterruptedError):
        run_month_refresh(
            folders, message(spark, 2, sale_id="a", sale_date=date(2026, 2, 1))
        )
    assert_same_rows(folders.read(), snapshot)


def test_refresh_interrupted_between_partitions_recovers_on_next_run(
    spark, folders, monkeypatch
):
    original_overwrite = PartitionedTable._overwrite_partitions
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable,
            "_overwrite_partitions",
            lambda *args: stop(original_overwrite(*args)),
        )
        run_month_refresh(
            folders,
            message(spark, 2, sale_id="a", sale_date=date(2026, 2, 1), revenue=7),
        )
    assert_same_rows(
        folders.read().select("sale_id", "sale_month", "revenue"),
        EXPECTED_AFTER_PARTITION_MOVE,
    )

    run_month_refresh(
        open_month_partitions(make_sales_df(spark, []), folders.root),
        make_sales_df(spark, [], "sale_feed"),
    )
    assert_same_rows(read_parquet_directly(folders), EXPECTED_AFTER_PARTITION_MOVE)


def test_initial_load_and_refresh_each_shuffle_full_rows_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_balanced = PartitionedTable._balanced
    full_row_shuffle_counts = []

    def spy(*args):
        df = original_balanced(*args)
        exchanges = [
            node
            for node in physical_plan(df).split("\n\n")
            if re.match(r"\(\d+\) Exchange", node)
        ]
        full_row_shuffle_counts.append(
            sum("dealer#" in node or "max#" in node for node in exchanges)
        )
        return df

    monkeypatch.setattr(PartitionedTable, "_balanced", spy)
    table = open_month_partitions(read_table(spark, odd_dir, "vehicle_sales"), tmp_path)
    run_month_refresh(table, read_table(spark, odd_dir, "sale_feed"))
    assert full_row_shuffle_counts == [1, 1]


@pytest.fixture
def small_tasks(spark):
    """Lower the advisory partition size to roughly 200 sales per task."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_large_month_and_duplicate_rows_do_not_skew_tasks(
    spark, tmp_path, small_tasks, monkeypatch
):
    skewed_sales = [
        dict(sale_id=f"s{i}", sale_date=date(2026, 1, 5), revenue=1) for i in range(500)
    ]
    duplicates = [dict(sale_id="again", revenue=1)] * 1000
    original_repartition = maintenance._dealt_by_month
    task_row_counts = []

    def spy(*args):
        df = original_repartition(*args)
        task_row_counts.extend(
            count for _, count in df.groupBy("_task").count().collect()
        )
        return df

    monkeypatch.setattr(maintenance, "_dealt_by_month", spy)
    table = open_month_partitions(
        make_sales_df(spark, skewed_sales * 2 + duplicates), tmp_path
    )
    updates = [
        dict(
            sale,
            feed_id=i,
            sent_at=datetime(2026, 7, 1),
            sale_date=date(2026, 1 + i % 2, 1),
            revenue=2,
        )
        for i, sale in enumerate(skewed_sales[:40])
    ]
    assert_same_rows(
        run_month_refresh(table, make_sales_df(spark, updates, "sale_feed")),
        [
            ("2026-01", 500, 480, 500, 500, True),
            ("2026-02", 0, 20, 0, 40, True),
            ("unknown", 1, 1, 1, 1, False),
        ],
    )
    file_counts = Counter(file.parts[0] for file in list_data_files(table.root))
    assert (
        file_counts["sale_month=2026-01"] > 1
        and file_counts["sale_month=2026-02"] == file_counts["sale_month=unknown"] == 1
    )
    assert max(task_row_counts) < 300


def test_refresh_resolves_null_ids_conflicting_ids_and_version_ties_within_affected_partitions(
    spark, tmp_path
):
    def make_sale(sale_id, month, revenue, **version):
        return dict(
            sale_id=sale_id,
            sale_date=month and date(2026, month, 9),
            revenue=revenue,
            **version,
        )

    version = dict(feed_id=1, sent_at=datetime(2026, 7, 1))
    sales = [
        make_sale(sale_id, month, month)
        for sale_id in (None, "clash")
        for month in (1, 2, 9)
    ]
    sales += [
        make_sale("named", 1, 1),
        make_sale("named", 3, 3),
        make_sale("named", 3, 4),
        make_sale("dated", 2, 2),
        make_sale("kept", 4, 4),
    ]
    feed = [
        make_sale("named", 2, 5, **version),
        make_sale("dated", None, 6, **version),
        make_sale(None, 1, 7, **version),
    ]
    feed += [
        make_sale("tied", 1, 9, **version),
        make_sale("tied", 2, 8, **version),
        make_sale("kept", 1, 99),
    ]
    table = open_month_partitions(make_sales_df(spark, sales * 2), tmp_path)
    report = run_month_refresh(table, make_sales_df(spark, feed, "sale_feed"))
    assert_same_rows(report.filter("NOT touched"), [("2026-09", 2, 2, 18, 18, False)])
    assert_same_rows(
        read_parquet_directly(table),
        [
            (None, "2026-01", 7),
            (None, "2026-09", 9),
            ("clash", "2026-02", 2),
            ("clash", "2026-09", 9),
            ("named", "2026-02", 5),
            ("dated", "unknown", 6),
            ("tied", "2026-02", 8),
            ("kept", "2026-04", 4),
        ],
    )


def test_refresh_handles_initially_empty_table(spark, tmp_path):
    table = open_month_partitions(make_sales_df(spark, []), tmp_path)
    assert run_month_refresh(table, make_sales_df(spark, [], "sale_feed")).isEmpty()
    report = run_month_refresh(table, message(spark, 1, sale_id="a", revenue=5))
    assert_same_rows(report, [("unknown", 0, 1, 0, 5, True)])
