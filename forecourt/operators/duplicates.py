"""Detect and remove duplicate rows. All comparisons are null-safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import total, has_multiple_values
from forecourt.functions.names import column, quoted

OCCURRENCE_COUNT_COL = "_copies"


def deduplicate_with_counts(
    df: DataFrame, count_column: str = OCCURRENCE_COUNT_COL
) -> DataFrame:
    """Return the distinct rows with their occurrence counts.

    A single shuffle yields both the deduplicated rows and the number removed. Map-side aggregation
    means even a heavily duplicated row is shuffled only once per task. A DataFrame that already
    has ``count_column`` is returned unchanged.
    """
    if count_column in df.columns:
        return df
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(count_column))


def summarize_deduplication(deduplicated_df: DataFrame) -> DataFrame:
    """Summarise the output of ``deduplicate_with_counts`` in one row: the number of rows read, kept and removed."""
    return deduplicated_df.agg(
        total(OCCURRENCE_COUNT_COL).alias("rows_read"),
        F.count("*").alias("rows_kept"),
        total(F.col(OCCURRENCE_COUNT_COL) - 1).alias("rows_removed"),
    )


def find_conflicting_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return ``row_count``, ``versions`` and ``differing_columns`` for each ID with multiple distinct rows."""
    value_cols = [name for name in df.columns if name != id_column]

    def has_conflict(value: Column) -> Column:
        return has_multiple_values(value) | has_multiple_values(value.isNull())

    conflict_exprs = [F.when(has_conflict(column(name)), name) for name in value_cols]
    grouped_by_id = deduplicate_with_counts(df).groupBy(quoted(id_column))
    return grouped_by_id.agg(
        F.sum(OCCURRENCE_COUNT_COL).alias("row_count"),
        F.count("*").alias("versions"),
        F.concat_ws(",", *conflict_exprs).alias("differing_columns"),
    ).filter("versions > 1")
