"""Upsert new sales and corrections from a change feed. Each message is a full snapshot of one sale."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import Lookup
from forecourt.sources.schemas import SALES_COLUMNS

SALE_VALUE_COLUMNS = tuple(name for name in SALES_COLUMNS if name != "sale_id")

# Ordering key for messages about the same sale: the highest value is the latest version.
VERSION_COLUMNS = ("sent_at", "feed_id")


def to_initial_versions(sales_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert booked sales to versions that sort before any feed message, retaining the extra columns in ``keep``."""
    return sales_df.selectExpr(
        *SALES_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "bigint(NULL) AS feed_id",
        *keep,
    )


def latest_versions(versions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each sale per ``by`` group. Map-side aggregation handles skewed sale IDs."""
    latest_df = versions_df.groupBy(*by, "sale_id").agg(
        F.max(F.struct(*VERSION_COLUMNS, *SALE_VALUE_COLUMNS)).alias("latest")
    )
    return latest_df.select(
        "sale_id",
        *[f"latest.{name}" for name in (*SALE_VALUE_COLUMNS, *VERSION_COLUMNS)],
        *by,
    )


def to_initial_table(sales_df: DataFrame) -> DataFrame:
    """Convert booked sales to the ``merge`` target schema, with no feed messages applied."""
    versions_df = to_initial_versions(sales_df).withColumn(
        "change_kind", F.lit("unchanged")
    )
    return versions_df.withColumn(
        "booked", F.when(F.lit(False), F.struct(*SALE_VALUE_COLUMNS))
    )


def merge(target_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed into the target, keeping the latest version of each sale, with one shuffle on ``sale_id``.

    Each row stores the version of its latest message, so a late-arriving older message never overwrites
    it. A corrected sale also retains its original values in ``booked``, so ``change_kind`` (inserted,
    updated or unchanged) does not depend on batch boundaries.
    """
    booked = F.when(F.isnull("feed_id"), F.struct(*SALE_VALUE_COLUMNS)).otherwise(
        F.col("booked")
    )
    versions_df = target_df.withColumn("booked", booked).unionByName(
        feed_df, allowMissingColumns=True
    )
    merged_df = versions_df.groupBy("sale_id").agg(
        F.max(
            F.struct(*VERSION_COLUMNS, F.struct(*SALE_VALUE_COLUMNS).alias("sale"))
        ).alias("latest"),
        F.max("booked").alias("booked"),
    )
    return merged_df.selectExpr(
        "sale_id",
        "latest.sale.*",
        *[f"latest.{name}" for name in VERSION_COLUMNS],
        "CASE WHEN booked IS NULL THEN 'inserted' WHEN booked = latest.sale THEN 'unchanged' ELSE 'updated' END"
        " AS change_kind",
        "if(latest.feed_id IS NULL, NULL, booked) AS booked",
    )


def merge_affected_sales(
    target_df: DataFrame, feed_df: DataFrame, duplicate_ids_df: DataFrame | None = None
) -> DataFrame:
    """Upsert like ``merge``, assuming ``sale_id`` is unique in the target except for IDs in ``duplicate_ids_df``.

    If the duplicate and feed IDs fit in a broadcast, only the affected sales are packed into structs and shuffled.
    """
    affected_ids_df = (
        feed_df.select("sale_id")
        if duplicate_ids_df is None
        else feed_df.select("sale_id").union(duplicate_ids_df)
    )
    affected_lookup = Lookup.of(
        affected_ids_df.distinct().withColumn("_named", F.lit(True))
    )
    if not affected_lookup.fits_broadcast:
        return merge(target_df, feed_df)
    unaffected_df = (
        affected_lookup.attach(target_df, ["sale_id"])
        .filter("_named IS NULL")
        .drop("_named")
    )
    return unaffected_df.unionByName(
        merge(affected_lookup.attach(target_df, ["sale_id"], "inner"), feed_df)
    )
