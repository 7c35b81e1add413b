"""Shared helpers for the cleaning steps: column updates and change tracking.

With ``track=True``, a step adds one change-tracking column per edited column, holding the row's change
count. These columns propagate through later steps, so a single aggregation totals the changes of every step.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.names import column, quoted
from forecourt.operators.joins import Lookup
from forecourt.runtime import create_local_df

CHANGE_SCHEMA = "step string, column_name string, affected bigint, fill_number double, fill_text string"

_CHANGE_COL_PREFIX = "_changed:"
_STATISTIC_COL_PREFIX = "_statistic:"


class ColumnEdit(NamedTuple):
    """A column's new value, a predicate for the affected rows, and the constant used for imputation, if any."""

    value: Column
    affected: Column
    fill: float | str | None = None


class ChangeCount(NamedTuple):
    """The number of column values or entire rows affected by one step."""

    step: str
    column_name: str | None
    affected: int
    fill_number: float | None
    fill_text: str | None


def _change_column_name(step: str, column_name: str = "") -> str:
    return f"{_CHANGE_COL_PREFIX}{step}:{column_name}"


def _get_change_columns(tracked_df: DataFrame) -> list[str]:
    return [name for name in tracked_df.columns if name.startswith(_CHANGE_COL_PREFIX)]


def apply_edits(
    df: DataFrame, step: str, edits: Mapping[str, ColumnEdit], track: bool
) -> DataFrame:
    """Apply one step's edits and drop the temporary statistic columns joined for them."""
    change_exprs = [
        F.when(edit.affected, 1)
        .otherwise(0)
        .alias(
            _change_column_name(step, name), metadata={"fill": json.dumps(edit.fill)}
        )
        for name, edit in edits.items()
        if track
    ]
    statistic_cols = {_STATISTIC_COL_PREFIX + name for name in edits}
    output_cols = [name for name in df.columns if name not in statistic_cols]
    return df.select(
        *[
            edits[name].value.alias(name) if name in edits else quoted(name)
            for name in output_cols
        ],
        *change_exprs,
    )


def track_row_changes(df: DataFrame, step_counts: Mapping[str, Column]) -> DataFrame:
    """Add change-tracking columns for row-level steps; ``step_counts`` maps each step to its per-row count."""
    return df.withColumns(
        {_change_column_name(step): count for step, count in step_counts.items()}
    )


def get_row_step_count(step: str) -> Column:
    """Return the column holding the per-row count for a row-level step."""
    return column(_change_column_name(step))


def deduplicate_tracked_rows(tracked_df: DataFrame, step: str) -> DataFrame:
    """Deduplicate rows, summing their change counts, and record the number of rows dropped under ``step``."""
    sum_exprs = [
        F.expr(f"sum({quoted(change_col)}) AS {quoted(change_col)}")
        for change_col in _get_change_columns(tracked_df)
    ]
    duplicate_count = (F.count("*") - 1).alias(_change_column_name(step))
    return tracked_df.groupBy(
        *map(quoted, drop_change_columns(tracked_df).columns)
    ).agg(*sum_exprs, duplicate_count)


def with_statistics(
    df: DataFrame,
    stats_df: DataFrame,
    by: Sequence[str],
    stat_fields: Mapping[str, str],
) -> tuple[DataFrame, dict[str, Any]]:
    """Look up statistics for ``df`` in ``stats_df``, which has one row per group and ``column_name``.

    ``stat_fields`` maps each column to the field it needs from ``stats_df``. Returns the DataFrame and each
    column's statistic: a scalar if ``by`` is empty, otherwise a column joined onto the DataFrame.
    """
    if not by:
        stats_by_column = {row.column_name: row for row in stats_df.collect()}
        return df, {
            name: stats_by_column[name][field] if name in stats_by_column else None
            for name, field in stat_fields.items()
        }
    pivot_exprs = [
        F.max(F.when(F.col("column_name") == name, F.col(field))).alias(
            _STATISTIC_COL_PREFIX + name
        )
        for name, field in stat_fields.items()
    ]
    joined_df = Lookup.of(stats_df.groupBy(*by).agg(*pivot_exprs)).attach(df, by)
    return joined_df, {
        name: column(_STATISTIC_COL_PREFIX + name) for name in stat_fields
    }


def drop_change_columns(tracked_df: DataFrame) -> DataFrame:
    """Drop all change-tracking columns."""
    return tracked_df.drop(*_get_change_columns(tracked_df))


def count_changes_per_row(tracked_df: DataFrame) -> Column:
    """Return each row's total change count across the tracked steps."""
    return sum(map(column, _get_change_columns(tracked_df)), F.lit(0))


def count_changes(tracked_df: DataFrame) -> list[ChangeCount]:
    """Sum all change-tracking columns in a single pass and return the totals in step order."""
    change_cols = _get_change_columns(tracked_df)
    totals = (
        tracked_df.selectExpr(
            *[f"sum({quoted(change_col)})" for change_col in change_cols]
        ).first()
        if change_cols
        else []
    )
    changes = []
    for change_col, affected in zip(change_cols, totals, strict=True):
        step, column_name = change_col.removeprefix(_CHANGE_COL_PREFIX).split(":", 1)
        fill_value = json.loads(
            tracked_df.schema[change_col].metadata.get("fill", "null")
        )
        fill_number, fill_text = (
            (None, fill_value) if isinstance(fill_value, str) else (fill_value, None)
        )
        changes.append(
            ChangeCount(
                step, column_name or None, affected or 0, fill_number, fill_text
            )
        )
    return changes


def build_change_report(tracked_df: DataFrame) -> DataFrame:
    """Return the result of ``count_changes`` as a DataFrame."""
    return create_local_df(
        tracked_df.sparkSession, count_changes(tracked_df), CHANGE_SCHEMA
    )
