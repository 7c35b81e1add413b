"""Exact and approximate data quality profiling of exports before cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import fold
from forecourt.operators import quality, sketches, spelling
from forecourt.operators.date_columns import profile_date_formats, parse_dates
from forecourt.operators.duplicates import find_conflicting_ids, deduplicate_with_counts
from forecourt.operators.imputation import preview_imputation
from forecourt.operators.missing import find_columns_with_nulls
from forecourt.operators.validity import violation_counts
from forecourt.plans.cleaning import SALES_SETTINGS, read_export
from forecourt.sources.schemas import SALES_AMOUNTS, SALES_CATEGORIES
from forecourt.sources.tables import read_table

MONITORED_TABLES = ("vehicle_sales", "vehicle_sales_raw", "dealer_stock_raw")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality snapshot and score for each monitored table."""
    snapshots = [
        quality.compute_quality_snapshot(read_export(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in MONITORED_TABLES
    ]
    return reduce(lambda left, right: left.unionByName(right), snapshots)


def quality_score_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sales export's data quality per dealer to show where bad records originate."""
    keyed_df = (
        read_export(spark, data_dir)
        .filter("dealer IS NOT NULL")
        .withColumn("dealer_key", fold("dealer"))
    )
    return quality.compute_quality_snapshot(
        keyed_df, by=["dealer_key"], rounded=False
    ).drop("column_count", "missing_pct")


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the sales export columns that have missing values."""
    return find_columns_with_nulls(read_export(spark, data_dir))


def duplicate_row_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicated row in the sales export with its occurrence count."""
    return deduplicate_with_counts(read_export(spark, data_dir), "copies").filter(
        "copies > 1"
    )


def conflicting_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale IDs whose rows still conflict after normalizing text and parsing dates."""
    normalized_df = read_export(spark, data_dir).withColumns(
        {name: fold(name) for name in SALES_CATEGORIES}
    )
    return find_conflicting_ids(
        parse_dates(normalized_df, ["sale_date"], day_first=True), "sale_id"
    )


def text_inconsistency_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count untrimmed values and one-off spelling variants in each text column of the sales export."""
    return quality.profile_text_inconsistency(read_export(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variants of each category value that has multiple spellings in the sales export."""
    return spelling.spelling_variants(read_export(spark, data_dir), SALES_CATEGORIES)


def date_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in the sales export, including the number of ambiguous dates."""
    return profile_date_formats(read_export(spark, data_dir), "sale_date")


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each configured validity rule."""
    tables = {name: read_table(spark, data_dir, name) for name in MONITORED_TABLES}
    return violation_counts(read_table(spark, data_dir, "validity_rules"), tables)


def column_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inferred role and imputation value for each inventory column."""
    return preview_imputation(read_export(spark, data_dir, "dealer_stock_raw"))


def approx_fill_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians of the valid amounts in the sales export."""
    return sketches.estimate_medians(
        read_export(spark, data_dir), SALES_AMOUNTS, SALES_SETTINGS.rules
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct value and distinct row counts for the sales export."""
    return sketches.estimate_distinct_counts(read_export(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each categorical column of the sales export."""
    return sketches.frequent_values(read_export(spark, data_dir), SALES_CATEGORIES)
