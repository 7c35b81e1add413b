"""Missing value detection and null counts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import percent
from forecourt.functions.names import quoted
from forecourt.operators.duplicates import OCCURRENCE_COUNT_COL
from forecourt.operators.reshape import aggregate_per_column

# Placeholder that other tools produce when they cast a missing value to a string.
MISSING_TEXT = "nan"


def nullify_missing_markers(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and the string ``nan`` with null in ``columns`` (all columns by default)."""
    markers = {
        "string": f"'{MISSING_TEXT}'",
        "double": "double('NaN')",
        "float": "float('NaN')",
    }
    return df.selectExpr(
        *[
            (
                f"nullif({quoted(name)}, {markers[dtype]}) AS {quoted(name)}"
                if dtype in markers and (columns is None or name in columns)
                else quoted(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def count_nulls_per_row(columns: Sequence[str]) -> Column:
    """Return an expression that counts the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def null_counts(
    df: DataFrame, extra_aggs: Callable[[str], Sequence[Column]] = lambda name: ()
) -> DataFrame:
    """Return the null count (``missing``) and null percentage (``missing_pct``) of each column.

    If ``df`` is the output of ``deduplicate_with_counts``, rows are weighted by their occurrence count.
    ``extra_aggs`` maps a column name to additional aggregates to compute in the same pass.
    """
    weight = OCCURRENCE_COUNT_COL if OCCURRENCE_COUNT_COL in df.columns else "1"
    row_count = F.expr(f"sum({weight}) AS row_count")
    aggs_by_column = {
        name: [
            F.expr(
                f"coalesce(sum(if({quoted(name)} IS NULL, {weight}, 0)), 0) AS missing"
            ),
            row_count,
            *extra_aggs(name),
        ]
        for name in df.columns
        if name != OCCURRENCE_COUNT_COL
    }
    missing_pct = percent(F.col("missing"), "row_count").alias("missing_pct")
    return (
        aggregate_per_column(df, aggs_by_column)
        .select("*", missing_pct)
        .drop("row_count")
    )


def find_columns_with_nulls(
    df: DataFrame, counts_df: DataFrame | None = None
) -> DataFrame:
    """Return the columns that contain nulls, with ``position`` ranking them by ascending null count.

    Pass a precomputed ``null_counts`` result as ``counts_df`` to avoid scanning ``df``.
    """
    counts_df = null_counts(df) if counts_df is None else counts_df
    position = F.row_number().over(Window.orderBy("missing", "column_name"))
    return counts_df.filter("missing > 0").select(
        "column_name", "missing", "missing_pct", position.alias("position")
    )
