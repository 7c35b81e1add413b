"""Helpers for reshaping between wide and long format, so any number of columns can share a single shuffle."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from forecourt.functions.names import quoted
from forecourt.runtime import create_local_df


def cells(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    dtype: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining nulls and the ``keep`` columns."""
    if not columns:
        return df.selectExpr(
            *keep, "'' AS column_name", f"CAST(NULL AS {dtype}) AS value"
        ).filter("false")
    typed_df = df.selectExpr(
        *keep,
        *[f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}" for name in columns],
    )
    return typed_df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), dtype: str = "string"
) -> DataFrame:
    """Count the occurrences (``row_count``) of each non-null ``value`` per column and ``by`` group."""
    non_null_df = cells(df, columns, by, dtype).filter("value IS NOT NULL")
    return non_null_df.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def aggregate_per_column(
    df: DataFrame,
    aggs_by_column: Mapping[str, Sequence[Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per ``by`` group and ``column_name``.

    The aggregates in ``aggs_by_column`` must have the same names and types for every column.
    """
    if not aggs_by_column:
        raise ValueError("There are no columns to measure")
    structs = [
        F.struct(F.lit(name).alias("column_name"), *aggregates)
        for name, aggregates in aggs_by_column.items()
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*structs).alias("columns"))
        .select(*by, F.inline("columns"))
    )


def group_by_column_name(df: DataFrame, columns: Iterable[str]) -> GroupedData:
    """Group by ``column_name``, ensuring each of ``columns`` has a group even if it has no rows."""
    placeholders_df = create_local_df(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True).groupBy(
        "column_name"
    )
