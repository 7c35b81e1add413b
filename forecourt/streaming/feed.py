"""Streaming jobs over the feed of new sales and corrections. Late messages are never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import month_start
from forecourt.functions.measures import percent, total
from forecourt.operators.missing import count_nulls_per_row
from forecourt.operators.validity import RULES
from forecourt.plans.cleaning import SALES_SETTINGS
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SALES_COLUMNS
from forecourt.sources.store import VersionedStore
from forecourt.streaming.arrivals import count_arrivals
from forecourt.streaming.runner import SNAPSHOTS, StreamJob, table_stream
from forecourt.streaming.state import deduplicate_by_key, track_latest_versions

# A message is late if it is sent more than this many days after the sale.
LATE_THRESHOLD_DAYS = 7

_AMOUNTS_SCHEMA = "month date, region string, units_sold bigint, revenue bigint"
_SORT_KEY_WIDTH = 16
_MESSAGE_COUNT_COLUMNS = (
    "messages",
    "missing_cells",
    "invalid_messages",
    "late_messages",
)


def message_archive(feed: DataFrame) -> StreamJob:
    """Build a job that archives feed messages, deduplicated by ``feed_id``."""

    def publish(batch_df: DataFrame, output: OutputFolder, _: VersionedStore) -> None:
        output.table("messages", batch_df)

    return StreamJob(deduplicate_by_key(feed, "feed_id"), "append", publish, "messages")


def _encode_sort_key(number: Column) -> Column:
    """Encode a 64-bit integer as a fixed-width string that preserves numeric order, with nulls first."""
    return F.lpad(
        F.coalesce(F.hex(number.bitwiseXOR(F.lit(-(2**63)))), F.lit("")),
        _SORT_KEY_WIDTH,
        "0",
    )


def monthly_revenue(feed: DataFrame) -> StreamJob:
    """Build a job that maintains revenue by month and region, retracting a corrected sale's old amounts.

    The state holds the latest version of each sale. Each micro-batch emits the new versions together with those
    they replace, and the delta is applied to the summary. Unchanged sales are not read.
    """
    sent_at_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', sent_at)"
    )
    amounts_json = F.to_json(
        F.struct(
            month_start("sale_date").alias("month"), "region", "units_sold", "revenue"
        )
    )
    version = F.concat(
        _encode_sort_key(sent_at_micros),
        _encode_sort_key(F.col("feed_id")),
        amounts_json,
    ).alias("version")

    def publish(
        batch_df: DataFrame, output: OutputFolder, store: VersionedStore
    ) -> None:
        changelog = batch_df.selectExpr(
            "stack(2, 1L, version, -1L, replaced) AS (sign, sale)"
        )
        changelog = changelog.withColumn(
            "sale",
            F.from_json(
                F.substr("sale", F.lit(2 * _SORT_KEY_WIDTH + 1)), _AMOUNTS_SCHEMA
            ),
        )
        deltas = changelog.selectExpr(
            "sale.month",
            "sale.region",
            "sign AS transactions",
            "sign * sale.units_sold AS units",
            "sign * sale.revenue AS revenue",
        ).dropna(subset=["month", "region"])
        sums = [
            total(name).alias(name) for name in ("transactions", "units", "revenue")
        ]
        summary = (
            store.latest("summary", deltas.schema)
            .union(deltas)
            .groupBy("month", "region")
            .agg(*sums)
        )
        output.table("summary", summary.filter("transactions > 0"))

    latest_versions = track_latest_versions(
        feed.select(F.col("sale_id").alias("key"), version)
    )
    return StreamJob(latest_versions, "update", publish, "summary", keep=SNAPSHOTS)


def quality_monitor(feed: DataFrame) -> StreamJob:
    """Build a job that reports daily deliveries, plus nulls, invalid numbers and lateness in distinct messages.

    The state has one key per day, whose arrival count is that day's delivery count, and one key per message,
    which contributes to the daily counts only when first seen.
    """
    sent_day = F.to_date("sent_at").alias("sent_day")
    is_invalid = F.greatest(
        *[RULES[rule](F.col(name)) for name, rule in SALES_SETTINGS.rules.items()]
    )
    message_metrics = feed.select(
        sent_day,
        "feed_id",
        F.lit(1).alias("messages"),
        count_nulls_per_row(SALES_COLUMNS).alias("missing_cells"),
        is_invalid.cast("int").alias("invalid_messages"),
        (F.datediff(sent_day, "sale_date") > LATE_THRESHOLD_DAYS)
        .cast("int")
        .alias("late_messages"),
    )

    def publish(
        batch_df: DataFrame, output: OutputFolder, store: VersionedStore
    ) -> None:
        deliveries = F.expr("if(feed_id IS NULL, arrivals, 0) AS deliveries")
        counts = [F.col(name).cast("bigint") for name in _MESSAGE_COUNT_COLUMNS]
        updates = batch_df.filter("feed_id IS NULL OR is_new").select(
            "sent_day", deliveries, *counts
        )
        message_count, missing_count, *other_counts = [
            total(name).alias(name) for name in _MESSAGE_COUNT_COLUMNS
        ]
        missing_pct = percent(missing_count, message_count * len(SALES_COLUMNS)).alias(
            "missing_pct"
        )
        delivery_count = F.max("deliveries").alias("deliveries")
        by_day = (
            store.latest("report", updates.schema).union(updates).groupBy("sent_day")
        )
        output.table(
            "report",
            by_day.agg(
                delivery_count, message_count, missing_count, missing_pct, *other_counts
            ),
        )

    state_keys = message_metrics.unionByName(
        feed.select(sent_day), allowMissingColumns=True
    )
    return StreamJob(
        count_arrivals(state_keys), "update", publish, "report", keep=SNAPSHOTS
    )


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its deduplicated messages."""
    return message_archive(table_stream(spark, data_dir, "sale_feed")).catch_up()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return revenue by month and region, using the latest version of each sale."""
    return monthly_revenue(table_stream(spark, data_dir, "sale_feed")).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its daily data quality report."""
    return quality_monitor(table_stream(spark, data_dir, "sale_feed")).catch_up()
