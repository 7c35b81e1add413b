"""Helpers for building small DataFrames and comparing results."""

import contextlib
import io
import math
import os
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.runtime import create_local_df
from forecourt.sources.schemas import SCHEMAS
from forecourt.sources.tables import table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each standard table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-6,
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and allowing for floating-point error."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, data.collect() if isinstance(data, DataFrame) else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {set(actual_rows) ^ set(expected_rows)}"[
        :2000
    ]
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = all(
            _is_close(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as running ``query`` in DuckDB."""
    relation = connect(data_dir).sql(query)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
    ]
    assert result.dtypes == list(zip(relation.columns, expected_types, strict=True))
    assert_same_rows(result, relation.fetchall())


def evaluate_column_function(spark, column_fn, values: Sequence[str | None]) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = create_local_df(spark, enumerate(values), "number int, text string")
    return [
        row[1]
        for row in sorted(
            df.select("number", column_fn(F.col("text"))).collect(),
            key=lambda row: row[0],
        )
    ]


def make_sales_df(
    spark, rows: Iterable[dict], name: str = "vehicle_sales"
) -> DataFrame:
    """Create a DataFrame with a standard table's schema, defaulting omitted columns to null."""
    schema = SCHEMAS[name]
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_report(spark, output_dir, name: str) -> DataFrame:
    """Read a job's CSV output with the standard CSV reader, as a downstream consumer would."""
    return spark.read.csv(
        f"{output_dir}/{name}.csv",
        header=True,
        inferSchema=True,
        escape='"',
        multiLine=True,
    )
