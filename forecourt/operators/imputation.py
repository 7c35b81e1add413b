"""Impute missing values with the exact median for numeric columns and the mode for text columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import arg_max
from forecourt.functions.names import column
from forecourt.operators.edits import ColumnEdit, apply_edits, with_statistics
from forecourt.operators.ordering import group_medians
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.reshape import aggregate_per_column, value_counts
from forecourt.operators.roles import CATEGORICAL, Roles, infer_column_role
from forecourt.operators.spelling import FREE_TEXT_LENGTH, mean_length, strip_columns
from forecourt.runtime import run_in_parallel, create_local_df

# Fallback fill value for an all-null text column.
UNKNOWN = "Unknown"


def compute_fill_values(
    df: DataFrame,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    by: Sequence[str] = (),
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the median (``fill_number``) or mode (``fill_text``) of each column with non-null values.

    Returns one row per ``by`` group and ``column_name``. Ties for the mode resolve to the smallest value.
    Pass ``counts`` to reuse precomputed ``value_counts`` of ``texts``.
    """
    mode_expr = arg_max("value", "row_count").alias("fill_text")
    counts = value_counts(df, texts, by) if counts is None else counts
    modes = counts.groupBy(*by, "column_name").agg(mode_expr)
    if by:
        medians = group_medians(df, numbers, by).withColumnRenamed(
            "median", "fill_number"
        )
        return modes.unionByName(medians, allowMissingColumns=True)
    medians, mode_rows = run_in_parallel(
        df.sparkSession, lambda: exact_quantiles(df, numbers, [0.5]), modes.collect
    )
    fills = [(name, median, None) for name, (median,) in medians.items()] + [
        (name, None, mode) for name, mode in mode_rows
    ]
    return create_local_df(
        df.sparkSession,
        fills,
        "column_name string, fill_number double, fill_text string",
    )


def impute(
    df: DataFrame,
    numbers: Sequence[str] = (),
    texts: Sequence[str] = (),
    by: Sequence[str] = (),
    fills: DataFrame | None = None,
    track: bool = False,
) -> DataFrame:
    """Impute nulls using ``compute_fill_values``, or ``fills`` precomputed from another DataFrame.

    Numeric columns become doubles, since the median of integers may be fractional. All-null numeric
    columns stay null; all-null text columns are filled with ``Unknown``. ``texts`` may also include
    boolean columns.
    """
    fill_fields = dict.fromkeys(numbers, "fill_number") | dict.fromkeys(
        texts, "fill_text"
    )
    if not fill_fields:
        return df
    fills = compute_fill_values(df, numbers, texts, by) if fills is None else fills
    df, fill_values = with_statistics(df, fills, by, fill_fields)

    def build_edit(name: str, dtype: str, fallback: str | None) -> ColumnEdit:
        value = column(name)
        fill = F.coalesce(F.lit(fill_values[name]), F.lit(fallback)).cast(dtype)
        constant = fallback if fill_values[name] is None else fill_values[name]
        return ColumnEdit(
            F.coalesce(value, fill),
            F.isnull(value) & F.isnotnull(fill),
            None if by else constant,
        )

    df = apply_edits(
        df,
        "median",
        {name: build_edit(name, "double", None) for name in numbers},
        track,
    )
    dtypes = dict(df.dtypes)
    mode_edits = {
        name: build_edit(
            name, dtypes[name], UNKNOWN if dtypes[name] == "string" else None
        )
        for name in texts
    }
    return apply_edits(df, "mode", mode_edits, track)


def preview_imputation(df: DataFrame) -> DataFrame:
    """Report each column's role, null count, fill value and free-text flag without applying the imputation."""
    roles = Roles.detect(df.schema)
    aggregations = {
        field.name: [
            F.lit(infer_column_role(field)).alias("role"),
            F.count_if(F.isnull(column(field.name))).alias("missing"),
            (
                mean_length(field.name)
                if field.name in roles.texts
                else F.expr("double(NULL)")
            ).alias("mean_length"),
        ]
        for field in df.schema
    }
    fills = compute_fill_values(
        strip_columns(df, roles.texts), roles.numbers, roles.texts
    )
    is_categorical = F.col("role") == CATEGORICAL
    return (
        aggregate_per_column(df, aggregations)
        .join(fills, "column_name", "left")
        .select(
            "column_name",
            "role",
            "missing",
            F.col("fill_number").alias("median_value"),
            F.when(is_categorical, F.coalesce("fill_text", F.lit(UNKNOWN))).alias(
                "mode_value"
            ),
            "mean_length",
            F.when(
                is_categorical, F.coalesce("mean_length", F.lit(0)) >= FREE_TEXT_LENGTH
            ).alias("free_text"),
        )
    )
