"""Test that streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators import channels
from forecourt.operators.forest import ForestModel, ForestSettings
from forecourt.plans import dashboard_sql, segmentation_sql
from forecourt.plans.revenue_model import (
    INPUTS,
    load_train_test_split,
    save_model,
    score_quotes,
)
from forecourt.sources import store
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import read_table, table_path
from forecourt.streaming import feed, feed_sql, sales, sales_sql, state
from forecourt.streaming.runner import STATE_STORE_CONF, read_stream, table_stream
from tests.support import assert_matches_sql, assert_same_rows, make_sales_df


def run_with_restarts(spark, data_dir, table, build_job, work_dir):
    """Stream a table as four files, simulating a crash before one commit and just after another."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    input_dir = work_dir / "inbox"
    store_dir = work_dir / "store"
    input_dir.mkdir()
    job = build_job(
        read_stream(spark, str(input_dir), SCHEMAS[table], files_per_batch=1)
    )

    def write_part(part):
        pq.write_table(
            arrow_table.take(list(range(part, len(arrow_table), 4))),
            input_dir / f"part{part}.parquet",
        )

    def publish_then_fail(*args):
        job.publish(*args)
        raise InterruptedError

    write_part(0)
    write_part(1)
    job.catch_up(store_dir)
    # Remove the last batch from Spark's commit log to simulate a crash right after the batch was published.
    for commit_file in ("1", ".1.crc"):
        (store_dir / "_progress/commits" / commit_file).unlink()
    job.catch_up(store_dir)

    write_part(2)
    write_part(3)
    with pytest.raises(StreamingQueryException):
        replace(job, publish=publish_then_fail).catch_up(store_dir)
    return job.catch_up(store_dir)


@pytest.mark.parametrize(
    "table, build, statement",
    [
        pytest.param(
            "sale_feed", feed.message_archive, feed_sql.DISTINCT_MESSAGES, id="archive"
        ),
        pytest.param(
            "sale_feed",
            feed.monthly_revenue,
            feed_sql.CURRENT_MONTHLY_REVENUE,
            id="revenue",
        ),
        pytest.param(
            "sale_feed", feed.quality_monitor, feed_sql.DAILY_FEED_QUALITY, id="quality"
        ),
        pytest.param(
            "vehicle_sales", sales.live_kpis, dashboard_sql.REGION_KPIS, id="kpis"
        ),
        pytest.param(
            "vehicle_sales",
            sales.live_channel_features,
            segmentation_sql.CHANNEL_FEATURES,
            id="features",
        ),
    ],
)
def test_output_is_independent_of_restarts_and_batch_boundaries(
    spark, odd_dir, tmp_path, table, build, statement
):
    assert_matches_sql(
        run_with_restarts(spark, odd_dir, table, build, tmp_path), statement, odd_dir
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_batch_writes_only_updated_channels_and_compaction_keeps_latest(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGED_AT_ONCE", 2)
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    job = sales.live_channel_features(
        read_stream(spark, str(input_dir), SCHEMAS["vehicle_sales"])
    )
    for dealers, fuel, revenue in [("abc", "CNG", 2**60 + 1), ("b", "Diesel", 1)]:
        rows = [
            dict(dealer=dealer, region="r", fuel_type=fuel, revenue=revenue)
            for dealer in dealers
        ]
        make_sales_df(spark, rows).write.mode("append").parquet(str(input_dir))
        features_df = job.catch_up(store_dir).select(
            "dealer", "total_revenue", "fuel_type_diversity", "top_fuel_type"
        )
    assert_same_rows(
        features_df,
        [
            ("a", 2**60 + 1, 1, "CNG"),
            ("b", 2**60 + 2, 2, "CNG"),
            ("c", 2**60 + 1, 1, "CNG"),
        ],
    )
    assert [
        len(pq.read_table(path)) for path in sorted(store_dir.glob("0*/*.parquet"))
    ] == [3, 1, 3]


def test_sale_is_shuffled_once_for_fuel_type_and_brand(spark, monkeypatch):
    original_reduced = state._reduced
    shuffle_inputs = []

    def capture_shuffle_input(*args):
        shuffle_inputs.append(original_reduced(*args))
        return shuffle_inputs[-1]

    monkeypatch.setattr(state, "_reduced", capture_shuffle_input)
    rows = [
        dict(dealer=dealer, region="r", fuel_type="CNG", brand="Alda", revenue=3)
        for dealer in "cabc"
    ]
    sales.live_channel_features(make_sales_df(spark, rows).coalesce(1))
    assert shuffle_inputs[0].select("dealer", "transactions", "revenue").collect() == [
        ("a", 1, 3),
        ("b", 1, 3),
        ("c", 2, 6),
    ]


def test_streaming_features_match_batch_for_nulls_blanks_and_duplicates(
    spark, tmp_path
):
    texts = (None, "", "x")
    rows = [
        dict(
            sale_id="same",
            dealer=dealer,
            region="r",
            fuel_type=fuel,
            brand=brand,
            revenue=-2,
            unit_price=7,
        )
        for dealer in texts
        for fuel in texts
        for brand in texts
    ]
    rows += [
        dict(dealer="x"),
        dict(dealer="no fuel", region="r"),
        dict(dealer="bare", region="", fuel_type="x"),
        {},
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = sales.live_channel_features(
        read_stream(spark, str(input_dir), SCHEMAS["vehicle_sales"])
    )
    for batch in ([], rows[::2], rows):
        make_sales_df(spark, batch).write.mode("append").parquet(str(input_dir))
        features_df = job.catch_up(tmp_path / "store")
    assert_same_rows(
        features_df.select("dealer", "brand_diversity"),
        [("", 2), ("x", 2), ("bare", 0)],
    )
    assert_same_rows(
        features_df, channels.features(make_sales_df(spark, rows[::2] + rows))
    )


def test_archive_state_stores_only_message_ids(spark, odd_dir, tmp_path):
    feed.message_archive(table_stream(spark, odd_dir, "sale_feed")).catch_up(tmp_path)
    state_df = spark.read.format("statestore").load(f"{tmp_path}/_progress")
    assert state_df.schema["key"].dataType.names == ["feed_id"]


def test_cleaning_deduplicates_across_batches_and_reuses_fill_values(
    spark, odd_dir, tmp_path
):
    history_df = read_table(spark, odd_dir, "vehicle_sales")
    sales.get_or_create_fill_values(history_df, tmp_path / "store")
    fill_values = sales.get_or_create_fill_values(
        history_df.filter("sale_id = 'lone'"), tmp_path / "store"
    )
    cleaned_df = run_with_restarts(
        spark,
        odd_dir,
        "vehicle_sales_raw",
        partial(sales.live_cleaning, fills=fill_values),
        tmp_path,
    )
    assert_matches_sql(cleaned_df, sales_sql.SALES_CLEANED_FROM_HISTORY, odd_dir)


def test_streaming_quote_scores_match_batch(spark, odd_dir, tmp_path):
    model = ForestModel.fit(
        load_train_test_split(spark, odd_dir)[0],
        INPUTS,
        ForestSettings(trees=3, max_depth=2),
    )
    model_dir = str(tmp_path / "model")
    save_model(spark, model, model_dir)
    scored_df = run_with_restarts(
        spark,
        odd_dir,
        "sale_quotes",
        partial(sales.live_scoring, model_dir=model_dir),
        tmp_path,
    )
    assert_same_rows(
        scored_df, score_quotes(model, read_table(spark, odd_dir, "sale_quotes"))
    )
