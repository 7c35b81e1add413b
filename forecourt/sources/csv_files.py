"""Write and read RFC 4180 CSV files with a lossless round trip."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.names import column

# Multiline CSV files are not splittable, so cap the rows per file to bound the size of each read task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a string, avoiding the scientific notation (1.0E7) Spark uses from ten million up."""
    decimal_str = F.regexp_replace(
        number.cast("decimal(38,12)").cast("string"), r"(\.\d+?)0*\z", "$1"
    )
    return F.when(F.abs(number).between(1e7, 1e25), decimal_str).otherwise(
        number.cast("string")
    )


def write_csv(
    df: DataFrame, path: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write CSV with a header, preserving whitespace. Nulls become empty fields and empty strings become ``""``."""
    formatted_cols = {
        name: _format_plain_decimal(column(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    formatted_cols |= {
        name: column(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = df.withColumns(formatted_cols).write.mode(mode).partitionBy(*partition_by)
    writer.options(**_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly.

    The exception is a null in a single-column table: it is written as a blank line, which readers skip.
    """
    # Spark reads any field equal to nullValue as null. With a sentinel that matches no field, only
    # unquoted empty fields become null and "" remains an empty string.
    options = {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)
