"""Incremental updates to stored sales from a feed of new sales and corrections."""

import math
from collections import Counter
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_label, month_start
from forecourt.functions.measures import total
from forecourt.functions.names import quoted
from forecourt.operators.corrections import (
    VERSION_COLUMNS,
    to_initial_versions,
    latest_versions,
    merge_affected_sales,
    to_initial_table,
)
from forecourt.runtime import (
    get_advisory_partition_bytes,
    checkpoint,
    collect_bounded,
    new_staging_path,
    create_local_df,
    stage,
    staging_scope,
)
from forecourt.sources.partition_folders import PartitionedTable
from forecourt.sources.schemas import SALES_COLUMNS
from forecourt.sources.tables import read_table

UNKNOWN_MONTH = "unknown"

# Approximate shuffle size of one sale (six short strings and five numbers). Only used to size tasks and files.
_SALE_BYTES = 100

# Skew detection: rows sampled per task's worth of data, and the sample count that marks a sale ID as a hot key.
_DRAWS_PER_TASK, _FREQUENT_DRAWS = 100, 20

_MIN_BUCKETS = 8
_MAX_MONTHS = 12 * 10_000


def _month_of_sale() -> Column:
    return F.coalesce(month_label("sale_date"), F.lit(UNKNOWN_MONTH)).alias(
        "sale_month"
    )


def _id_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("sale_id"), F.lit(buckets)).alias("id_bucket")


def _cast_to_stored_schema(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    return rows.select(
        [F.col(field.name).cast(field.dataType) for field in stored_df.schema]
    )


def run_upsert(
    sales: DataFrame, feed: DataFrame, table_dir: str, bucket_rows: int = 5_000_000
) -> DataFrame:
    """Upsert the feed into the stored table, initializing it from the booked ``sales`` if needed, and return it.

    The table is hash-partitioned by ID into buckets sized for up to ``bucket_rows`` booked sales. Later merges read
    and rewrite only the affected buckets. The previous table stays readable until the merged rows are safely written.
    """
    table = PartitionedTable(feed.sparkSession, table_dir, "id_bucket")
    if table.exists():
        table.finish()
        num_buckets = table.properties()["buckets"]
        affected_buckets = [
            row[0]
            for row in collect_bounded(
                feed.select(_id_bucket(num_buckets)).distinct(), num_buckets, "buckets"
            )
        ]
        stored_df = table.read(affected_buckets)
        merged_df = merge_affected_sales(stored_df.drop("id_bucket"), feed)
        table.replace(
            _cast_to_stored_schema(
                merged_df.select("*", _id_bucket(num_buckets)), stored_df
            ),
            affected_buckets,
        )
    else:
        num_buckets = max(sales.count() // bucket_rows + 1, _MIN_BUCKETS)
        duplicate_ids = (
            sales.groupBy("sale_id").count().filter("count > 1").drop("count")
        )
        merged_df = merge_affected_sales(to_initial_table(sales), feed, duplicate_ids)
        table.create(
            merged_df.select("*", _id_bucket(num_buckets)), buckets=num_buckets
        )
    return table.read().drop("id_bucket")


def _sales_per_task(spark: SparkSession) -> int:
    return math.ceil(get_advisory_partition_bytes(spark) / _SALE_BYTES)


def _dealt_by_month(rows: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Allocate partitions to each month by row count and hash its rows into them by ID, recorded in ``_task``.

    Each partition holds one output file's rows with all their duplicates and conflicting versions, so the merge
    and the write share one shuffle.
    """
    rows_per_task = _sales_per_task(rows.sparkSession)
    task_counts = [math.ceil(size / rows_per_task) for size in sizes.values()]
    task_ranges = zip(
        sizes, accumulate(task_counts, initial=0), task_counts, strict=False
    )
    task_ranges_df = create_local_df(
        rows.sparkSession, task_ranges, "sale_month string, _first int, _tasks int"
    )
    task_id = F.expr(
        "coalesce(_first + int(pmod(xxhash64(sale_id), _tasks)), 0) AS _task"
    )
    assigned_df = rows.join(F.broadcast(task_ranges_df), "sale_month", "left").select(
        *map(quoted, rows.columns), task_id
    )
    return assigned_df.repartitionById(max(sum(task_counts), 1), "_task")


def _deduplicate_and_partition_by_month(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and repartition them by month.

    All duplicates of a sale go to one task, so months with a hot key are deduplicated first to avoid skew.
    Sampling only identifies those months; it never affects which rows are stored.
    """
    df = sales.withColumn("sale_month", _month_of_sale())
    sampled_id_hash = F.when(
        F.rand(0) < _DRAWS_PER_TASK / _sales_per_task(sales.sparkSession),
        F.xxhash64("sale_id"),
    )
    sample_counts = (
        df.withColumn("_drawn", sampled_id_hash).groupBy("sale_month", "_drawn").count()
    )
    is_skewed = F.bool_or(F.isnotnull("_drawn") & (F.col("count") >= _FREQUENT_DRAWS))
    month_stats = collect_bounded(
        sample_counts.groupBy("sale_month").agg(F.sum("count"), is_skewed),
        _MAX_MONTHS,
        "months",
    )
    if skewed_months := [month for month, _, has_hot_key in month_stats if has_hot_key]:
        in_skewed_month = F.col("sale_month").isin(skewed_months)
        df = df.filter(~in_skewed_month).union(df.filter(in_skewed_month).distinct())

    # The write already needs a sort by month. This window shares it, whereas ``distinct`` would add two hash tables.
    dedup_window = Window.partitionBy(
        "sale_month", "_task", *map(quoted, sales.columns)
    ).orderBy("sale_id")
    partitioned_df = _dealt_by_month(
        df, {month: size for month, size, _ in month_stats}
    )
    return (
        partitioned_df.withColumn("_copy", F.row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_task", "_copy")
    )


def _find_conflicting_versions(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all versions of sales that have more than one, with ``named`` flagging sales present in ``changes``.

    Keeps only the columns that determine a sale's target month; ``sale_date`` is truncated to the month start.
    """
    ranking_columns = (
        "sale_id",
        *VERSION_COLUMNS,
        month_start("sale_date").alias("sale_date"),
    )
    incoming_versions = changes.select(
        *ranking_columns, F.isnotnull("sale_id").alias("named")
    )
    versions = incoming_versions.union(stored_df.select(*ranking_columns, F.lit(False)))
    sale_window = Window.partitionBy("sale_id")
    counted_df = versions.withColumns(
        {
            "named": F.bool_or("named").over(sale_window),
            "versions": F.count("*").over(sale_window),
        }
    )
    return counted_df.filter("versions > 1").drop("versions")


def _find_cross_month_moves(
    conflicting_versions: DataFrame, months: Collection[str]
) -> DataFrame:
    """Return tombstones for sales moving between ``months``: the latest version under each old ``sale_month``."""
    candidates = conflicting_versions.select("*", _month_of_sale()).filter(
        F.col("sale_month").isin(list(months))
    )
    latest_version = F.max(F.struct(*VERSION_COLUMNS, "sale_date")).over(
        Window.partitionBy("sale_id")
    )
    moved_df = candidates.withColumn("winner", latest_version).filter(
        "winner.sale_date IS DISTINCT FROM sale_date"
    )
    return moved_df.select("sale_id", "winner.*", "sale_month")


def open_month_partitions(sales: DataFrame, table_dir: str) -> PartitionedTable:
    """Open the month-partitioned table at ``table_dir``, creating it from deduplicated ``sales`` if needed."""
    table = PartitionedTable(sales.sparkSession, table_dir, "sale_month")
    if not table.exists():
        table.create(
            to_initial_versions(
                _deduplicate_and_partition_by_month(sales), keep=["sale_month"]
            ),
            dealt=True,
        )
    return table


def run_month_refresh(table: PartitionedTable, feed: DataFrame) -> DataFrame:
    """Apply the feed by rewriting only the affected month partitions, after completing any interrupted refresh.

    Each sale's target month is resolved from IDs and versions alone, so stored rows are shuffled only once.
    Returns each month's row count and revenue before and after, read from the stored files, and a ``touched``
    flag marking rewritten months.
    """

    def compute_month_stats(suffix: str) -> DataFrame:
        measures = F.count("*").alias(f"rows_{suffix}"), total("revenue").alias(
            f"revenue_{suffix}"
        )
        return checkpoint(table.read().groupBy("sale_month").agg(*measures))

    table.finish()
    stats_before = compute_month_stats("before")
    with staging_scope(feed.sparkSession):
        changes = stage(latest_versions(feed))
        conflicting_versions = stage(_find_conflicting_versions(table.read(), changes))
        change_months_df = (
            conflicting_versions.filter("named")
            .select(_month_of_sale())
            .union(changes.select(_month_of_sale()))
        )
        month_sizes = Counter(
            dict(
                collect_bounded(
                    change_months_df.groupBy("sale_month").count(),
                    _MAX_MONTHS,
                    "months",
                )
            )
        )
        affected_months = list(month_sizes)
        stored_counts = stats_before.filter(
            F.col("sale_month").isin(affected_months)
        ).select("sale_month", "rows_before")
        month_sizes.update(dict(stored_counts.collect()))

        stored_df = table.read(affected_months)
        versions = (
            stored_df.drop("sale_month")
            .unionByName(changes)
            .select("*", _month_of_sale())
        )
        versions = versions.unionByName(
            _find_cross_month_moves(conflicting_versions, affected_months),
            allowMissingColumns=True,
        )
        latest_df = latest_versions(
            _dealt_by_month(versions, month_sizes), by=["sale_month", "_task"]
        )
        # In a moved sale's old partition the latest row is its tombstone, identified by a date in another month.
        merged_df = latest_df.filter(F.col("sale_month") == _month_of_sale())
        table.replace(
            _cast_to_stored_schema(merged_df, stored_df), affected_months, dealt=True
        )

    combined_stats = stats_before.unionByName(
        compute_month_stats("after"), allowMissingColumns=True
    )
    sum_exprs = [
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "revenue_before", "revenue_after")
    ]
    return (
        combined_stats.groupBy("sale_month")
        .agg(*sum_exprs)
        .withColumn("touched", F.col("sale_month").isin(affected_months))
    )


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the booked sales and return each sale's latest version and change type."""
    sales = read_table(spark, data_dir, "vehicle_sales")
    feed = read_table(spark, data_dir, "sale_feed")
    return run_upsert(sales, feed, new_staging_path(spark, "sales-store")).select(
        *SALES_COLUMNS, "feed_id", "change_kind"
    )


def monthly_folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the booked sales and return before and after totals for each month partition."""
    table = open_month_partitions(
        read_table(spark, data_dir, "vehicle_sales"),
        new_staging_path(spark, "month-folders"),
    )
    return run_month_refresh(table, read_table(spark, data_dir, "sale_feed"))
