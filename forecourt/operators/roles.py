"""Deciding how each column is to be cleaned: as a date, as a number or as a category."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from forecourt.functions.csv_fields import FIELD_TYPES
from forecourt.functions.names import column
from forecourt.operators.reshape import aggregate_per_column
from forecourt.runtime import create_local_df

# A column whose lower-cased name contains one of these holds dates, whatever its type.
DATE_HINTS = ("date", "dob", "timestamp")

DATE = "date"
NUMERIC = "numeric"
CATEGORICAL = "categorical"

ID_NAME_PATTERN = r"(?i)(^|[\W_])id$"

_INTEGER_PATTERN = r"\A\s*[-+]?\d{1,15}\s*\z"
# A run of more than 15 digits is a code: filling gaps makes numbers doubles, which would change its digits.
NUMBER_PATTERN = r"\A\s*+[-+]?+(?!\d{16,}\s*\z)(\d++(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*\z"


def infer_column_role(field: StructField) -> str:
    """A column's role by its name and type."""
    if any(hint in field.name.lower() for hint in DATE_HINTS):
        return DATE
    return NUMERIC if isinstance(field.dataType, NumericType) else CATEGORICAL


def column_role_expr(name: Column | str, holds_text: Column) -> Column:
    """The same rule as ``role_of``, for column names that are themselves data."""
    return (
        F.when(F.lower(name).rlike("|".join(DATE_HINTS)), DATE)
        .when(holds_text, CATEGORICAL)
        .otherwise(NUMERIC)
    )


@dataclass(frozen=True)
class Roles:
    """Column names by role, in table order. Categories are ``texts``, or ``flags`` if they are booleans."""

    dates: tuple[str, ...]
    numbers: tuple[str, ...]
    texts: tuple[str, ...]
    flags: tuple[str, ...] = ()

    @classmethod
    def detect(
        cls, schema: StructType, exclude: Collection[str | None] = ()
    ) -> "Roles":
        """Sort the columns of ``schema`` into roles, without reading any data."""
        fields = [
            (field, infer_column_role(field))
            for field in schema
            if field.name not in exclude
        ]
        categories = [field for field, role in fields if role == CATEGORICAL]
        return cls(
            dates=tuple(field.name for field, role in fields if role == DATE),
            numbers=tuple(field.name for field, role in fields if role == NUMERIC),
            texts=tuple(
                field.name
                for field in categories
                if isinstance(field.dataType, StringType)
            ),
            flags=tuple(
                field.name
                for field in categories
                if isinstance(field.dataType, BooleanType)
            ),
        )


def guess_id_column(names: Collection[str]) -> str | None:
    """The first name whose last word is "id", as in ``Sale ID`` or ``stock_id``."""
    return next((name for name in names if re.search(ID_NAME_PATTERN, name)), None)


def infer_types(
    text: DataFrame, keep_as_text: Collection[str | None] = ()
) -> tuple[DataFrame, DataFrame]:
    """Give each text column of a CSV file the type that all its values have, so that none is lost.

    Returns the typed table, and one row per column with its ``data_type``, ``role`` and ``filled`` cells.
    """
    measures = {
        name: [
            F.count(column(name)).alias("filled"),
            F.count_if(column(name).rlike(NUMBER_PATTERN)).alias("numbers"),
            F.count_if(column(name).rlike(_INTEGER_PATTERN)).alias("whole_numbers"),
            F.count_if(column(name).rlike(FIELD_TYPES["boolean"])).alias("flags"),
        ]
        for name in text.columns
    }
    typed, findings = {}, []
    for name, filled, numbers, whole_numbers, flags in aggregate_per_column(
        text, measures
    ).collect():
        role = infer_column_role(text.schema[name])
        stays = role == DATE or name in keep_as_text
        if stays or numbers < filled:
            kind = "boolean" if flags == filled and not stays else "string"
        else:
            kind = "bigint" if 0 < numbers == whole_numbers else "double"
            role = NUMERIC
        typed[name] = column(name).cast(kind)
        findings.append((name, kind, role, filled))
    schema = "column_name string, data_type string, role string, filled bigint"
    return text.withColumns(typed), create_local_df(text.sparkSession, findings, schema)
