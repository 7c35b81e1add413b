"""Parse manually entered date columns and profile their formats."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    ISO_DATE_PATTERN,
    parse_date,
    parse_free_form,
    parse_timestamp,
)
from forecourt.functions.names import column
from forecourt.functions.text import strip
from forecourt.operators.edits import ColumnEdit, apply_edits
from forecourt.operators.reshape import cells

DATE_PARSERS: dict[str, Callable[[Column, bool], Column]] = {
    "date": parse_date,
    "timestamp": parse_timestamp,
    "free_form": parse_free_form,
}

_DAY_OVER_12_PATTERN = r"(1[3-9]|2\d|3[01])"


def parse_dates(
    df: DataFrame,
    columns: Sequence[str],
    parser: str = "date",
    day_first: bool = False,
    track: bool = False,
) -> DataFrame:
    """Parse ``columns`` with one of the ``DATE_PARSERS``; unparseable values become null.

    Only parse failures are tracked as changes. Date and timestamp columns are left unchanged.
    """
    dtypes = dict(df.dtypes)
    edits = {}
    for name in columns:
        raw = column(name)
        is_temporal = dtypes[name].startswith(("date", "timestamp"))
        parsed = (
            raw if is_temporal else DATE_PARSERS[parser](raw.cast("string"), day_first)
        )
        edits[name] = ColumnEdit(parsed, raw.isNotNull() & parsed.isNull())
    return apply_edits(df, "dates", edits, track)


def mostly_day_first(dates: Column) -> Column:
    """Return whether unambiguous day-first dates, such as 23.04.25, outnumber month-first ones in a group."""
    day_first_count = F.count_if(
        strip(dates).rlike(rf"\A{_DAY_OVER_12_PATTERN}[-/.]\d\d?[-/.]\d\d")
    )
    month_first_count = F.count_if(
        strip(dates).rlike(rf"\A\d\d?[-/.]{_DAY_OVER_12_PATTERN}[-/.]\d\d")
    )
    return day_first_count > month_first_count


def is_mostly_day_first(df: DataFrame, columns: Sequence[str]) -> bool:
    """Evaluate ``mostly_day_first`` over the combined values of ``columns``."""
    return cells(df, columns).agg(mostly_day_first(F.col("value"))).first()[0]


def profile_date_formats(df: DataFrame, column_name: str) -> DataFrame:
    """Count a column's dates by ``kind``, which classifies their day-first versus month-first ambiguity."""
    # Date columns have low cardinality, so aggregate first and parse each distinct value once.
    value_counts_df = df.groupBy(column(column_name).alias("text")).count()
    text = F.col("text")
    parsed_df = value_counts_df.withColumns(
        {"month_first": parse_date(text), "day_first": parse_date(text, day_first=True)}
    )
    leading_number = F.substring(strip(text), 1, 2).try_cast("int")
    kind = (
        F.when(text.isNull(), "missing")
        .when(F.isnull("month_first"), "unparseable")
        .when(text.rlike(ISO_DATE_PATTERN), "iso")
        .when(F.expr("month_first != day_first"), "ambiguous")
        .when(F.month("day_first") == F.day("day_first"), "same_either_way")
        .when(leading_number == F.month("day_first"), "month_first_only")
        .otherwise("day_first_only")
    )
    return parsed_df.groupBy(kind.alias("kind")).agg(
        F.sum("count").alias("row_count"),
        F.min("month_first").alias("first_date"),
        F.max("month_first").alias("last_date"),
    )
