"""Clean records from many files with unknown, heterogeneous schemas in one set of Spark stages.

Files with the same header names, in any order, share a *layout*. Each layout is cleaned as a separate table,
so no record gains a column that its file lacks. Records are arrays and the output has one row per cell, so there
is no limit on the number of layouts or column names.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import FIELD_TYPES
from forecourt.functions.dates import parse_free_form
from forecourt.functions.text import category_case, fold, strip
from forecourt.operators import quality
from forecourt.operators.date_columns import mostly_day_first
from forecourt.operators.duplicates import OCCURRENCE_COUNT_COL
from forecourt.operators.imputation import impute
from forecourt.operators.joins import Lookup
from forecourt.operators.roles import (
    CATEGORICAL,
    DATE,
    ID_NAME_PATTERN,
    NUMBER_PATTERN,
    NUMERIC,
    column_role_expr,
)
from forecourt.operators.spelling import FREE_TEXT_LENGTH, mean_length
from forecourt.runtime import stage

ID, FLAG, FREE_TEXT = "id", "boolean", "free_text"

_COLUMN_KEYS = ["layout", "index"]
_RECORD_KEYS = ["layout", "file_id", "line_no"]


@dataclass(frozen=True)
class CleanedCells:
    """The results of ``clean_any_shape``.

    Attributes:
        cells: One row per retained record and column, with the value typed by ``role`` and a ``was_filled`` flag.
        columns: The inferred ``role`` of each column in each layout.
        unreadable: Non-numeric values found in numeric columns, with their file, line and column.
        audit: The number of records or values ``affected`` per layout, step and column.
        quality: Data quality metrics per layout and ``stage`` (before and after cleaning).
    """

    cells: DataFrame
    columns: DataFrame
    unreadable: DataFrame
    audit: DataFrame
    quality: DataFrame


def _deduplicate_records(records: DataFrame, values_col: str) -> DataFrame:
    """Deduplicate each layout on ``values_col``, keeping the first record and its occurrence count."""
    first_occurrence = F.min(F.struct("file_id", "line_no")).alias("first")
    groups = records.groupBy("layout", values_col).agg(
        first_occurrence, F.count("*").alias(OCCURRENCE_COUNT_COL)
    )
    return groups.select("layout", "first.*", values_col, OCCURRENCE_COUNT_COL)


def _infer_column_roles(
    source: DataFrame, layouts: DataFrame, min_numeric_ratio: float
) -> DataFrame:
    value = F.col("value")
    column_stats = (
        source.select("layout", F.posexplode("fields").alias("index", "value"))
        .groupBy(_COLUMN_KEYS)
        .agg(
            (
                F.count_if(value.rlike(NUMBER_PATTERN))
                < min_numeric_ratio * F.count(value)
            ).alias("holds_text"),
            F.bool_and(strip(value).rlike(FIELD_TYPES["boolean"])).alias("holds_flags"),
            mean_length("value").alias("length"),
            mostly_day_first(value).alias("day_first"),
        )
    )
    base_role = column_role_expr("column_name", F.col("holds_text"))
    role = (
        F.when(
            F.col("column_name").rlike(ID_NAME_PATTERN)
            | (F.col("column_name") == F.col("id_column")),
            ID,
        )
        .when(base_role != CATEGORICAL, base_role)
        .when(F.col("holds_flags"), FLAG)
        .when(F.col("length") >= FREE_TEXT_LENGTH, FREE_TEXT)
        .otherwise(CATEGORICAL)
    )
    id_column = (
        "id_column"
        if "id_column" in layouts.columns
        else F.lit(None).cast("string").alias("id_column")
    )
    layout_columns = layouts.select(
        "layout", id_column, F.posexplode("names").alias("index", "column_name")
    )
    return column_stats.join(layout_columns, _COLUMN_KEYS).select(
        *_COLUMN_KEYS, "column_name", role.alias("role"), "day_first"
    )


def _standardize_value(value: Column, column: Column) -> Column:
    """Standardize a value according to its column's role, keeping it as a string."""
    timestamp = F.when(column["day_first"], parse_free_form(value, True)).otherwise(
        parse_free_form(value, False)
    )
    return (
        F.when(column["role"] == CATEGORICAL, category_case(strip(value)))
        .when(
            column["role"] == NUMERIC,
            F.when(value.rlike(NUMBER_PATTERN), value).cast("double").cast("string"),
        )
        .when(column["role"] == DATE, timestamp.cast("string"))
        .when(column["role"] == FREE_TEXT, strip(value))
        .when(column["role"] == FLAG, fold(value))
        .otherwise(value)
    )


def _impute_missing(cells: DataFrame) -> DataFrame:
    """Impute missing numeric and text values. IDs and dates are never imputed."""
    role, value = F.col("role"), F.col("value")
    is_text = role.isin(CATEGORICAL, FREE_TEXT, FLAG)
    typed_cells = cells.withColumns(
        {
            "number": F.when(role == NUMERIC, value).cast("double"),
            "text": F.when(is_text, value),
        }
    )
    imputed_value = (
        F.when(role == NUMERIC, F.col("number").cast("string"))
        .when(is_text, F.col("text"))
        .otherwise(value)
    )
    imputed = impute(typed_cells, ["number"], ["text"], by=_COLUMN_KEYS)
    was_filled = value.isNull() & imputed_value.isNotNull()
    return imputed.withColumns({"was_filled": was_filled, "value": imputed_value}).drop(
        "number", "text"
    )


def _build_audit_log(
    source: DataFrame, changes: DataFrame, deduplicated: DataFrame, imputed: DataFrame
) -> DataFrame:
    def build_entries(df: DataFrame, step: str, affected_expr: str = "1") -> DataFrame:
        name_expr = (
            "column_name"
            if "column_name" in df.columns
            else "string(NULL) AS column_name"
        )
        return df.selectExpr(
            "layout", f"'{step}' AS step", name_expr, f"{affected_expr} AS affected"
        )

    is_numeric = F.col("role") == NUMERIC
    is_date = F.col("role") == DATE
    parse_failures = changes.filter("value IS NULL")
    step_entries = [
        build_entries(source, "load", OCCURRENCE_COUNT_COL),
        build_entries(source, "dedup_raw", f"{OCCURRENCE_COUNT_COL} - 1"),
        build_entries(
            parse_failures.filter(is_numeric), "unreadable", OCCURRENCE_COUNT_COL
        ),
        build_entries(
            changes.filter(~is_numeric & ~is_date).filter("value != written"), "text"
        ),
        build_entries(parse_failures.filter(is_date), "dates"),
        build_entries(
            deduplicated, "dedup_standardized", f"{OCCURRENCE_COUNT_COL} - 1"
        ),
        build_entries(imputed.filter(is_numeric).filter("was_filled"), "median"),
        build_entries(imputed.filter(~is_numeric).filter("was_filled"), "mode"),
    ]
    entries = reduce(
        DataFrame.unionByName,
        [df.withColumn("step_no", F.lit(n)) for n, df in enumerate(step_entries, 1)],
    )
    totals = entries.groupBy("layout", "step_no", "step", "column_name").agg(
        F.sum("affected").alias("affected")
    )
    return totals.filter("affected > 0")


def clean_any_shape(
    records: DataFrame, layouts: DataFrame, min_numeric_ratio: float = 1.0
) -> CleanedCells:
    """Clean ``records`` (``file_id``, ``line_no``, ``layout``, ``fields``) using the column ``names`` in ``layouts``.

    Roles and day/month order are inferred per column. A column is numeric if at least ``min_numeric_ratio``
    of its values are numbers; its other values are quarantined and logged, then imputed as missing.
    ID columns are left unchanged: those whose name ends in the word "id", and a layout's ``id_column`` if set.
    """
    source = stage(_deduplicate_records(records, "fields"))
    column_roles = stage(_infer_column_roles(source, layouts, min_numeric_ratio))
    column_specs = F.sort_array(
        F.collect_list(F.struct(*column_roles.drop("layout").columns))
    ).alias("columns")
    layout_lookup = Lookup.of(column_roles.groupBy("layout").agg(column_specs))

    def explode_cells(df: DataFrame, **array_cols: str) -> DataFrame:
        """Explode to one row per record and column, with the column's metadata and its element from each array."""
        aliased_arrays = [
            F.col(source_col).alias(name)
            for name, source_col in {"column": "columns", **array_cols}.items()
        ]
        passthrough_cols = df.drop("fields", "values").columns
        exploded = layout_lookup.attach(df, ["layout"], "inner").select(
            *passthrough_cols, F.inline(F.arrays_zip(*aliased_arrays))
        )
        return exploded.select(*passthrough_cols, "column.*", *array_cols)

    values = F.zip_with("fields", "columns", _standardize_value)
    standardized = stage(
        layout_lookup.attach(source, ["layout"], "inner")
        .withColumn("values", values)
        .drop("columns")
    )
    deduplicated = stage(_deduplicate_records(standardized, "values"))
    imputed = stage(
        _impute_missing(
            stage(
                explode_cells(deduplicated.drop(OCCURRENCE_COUNT_COL), value="values")
            )
        )
    )

    role, value = F.col("role"), F.col("value")
    cleaned_cells = imputed.select(
        *_RECORD_KEYS,
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        "role",
        F.when(~role.isin(NUMERIC, DATE), value).alias("text_value"),
        F.when(role == NUMERIC, value).cast("double").alias("number_value"),
        F.when(role == DATE, value).cast("timestamp_ntz").alias("date_value"),
        "was_filled",
    )
    invalid_numbers = explode_cells(records, written="fields").filter(
        (role == NUMERIC) & ~F.col("written").rlike(NUMBER_PATTERN)
    )
    changes = explode_cells(standardized, written="fields", value="values").filter(
        "written IS NOT NULL"
    )
    quality_before, quality_after = (
        quality.compute_cell_quality_snapshot(
            cells, _RECORD_KEYS, ~role.isin(NUMERIC, DATE)
        ).withColumn("stage", F.lit(stage_name))
        for stage_name, cells in (
            ("before", explode_cells(source, value="fields")),
            ("after", imputed.withColumn(OCCURRENCE_COUNT_COL, F.lit(1))),
        )
    )
    audit = _build_audit_log(source, changes, deduplicated, imputed)
    quarantined = invalid_numbers.select(*_RECORD_KEYS, "column_name", "written")
    return CleanedCells(
        cleaned_cells,
        column_roles,
        quarantined,
        audit,
        quality_before.union(quality_after),
    )
