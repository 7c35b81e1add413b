"""Read the standard tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.csv_records import CsvFiles
from forecourt.sources.sales_files import load_files
from forecourt.sources.schemas import SALES_HEADERS, SCHEMAS

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_csv(path: str) -> bool:
    """Return whether ``path`` (a file, directory or glob) has a CSV extension."""
    return path.rstrip("/").lower().endswith(CSV_SUFFIXES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name`` from ``data_dir``."""
    return read_path(spark, table_path(data_dir, name), SCHEMAS[name])


def read_path(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet or CSV data with a declared schema.

    CSV columns are matched by schema name or sales export header, in any order, and parsed by ``load_files``.
    Rejected records and skipped files raise an error instead of being silently dropped.
    """
    if not is_csv(path):
        return spark.read.schema(schema).parquet(path)
    result = load_files(CsvFiles.read(spark, path), schema, own_export=True)
    skipped = result.files.filter("NOT is_used").selectExpr(
        "file", "0L AS record_no", "'columns_missing' AS reason"
    )
    if errors := result.rejected.drop("text").union(skipped).take(3):
        raise ValueError(
            f"Not all of {path} can be read, for instance {errors}; load-sales sets such records aside"
        )
    return result.rows.select(schema.names)


def with_export_headers(sales: DataFrame) -> DataFrame:
    """Rename the sales columns to their CSV export headers."""
    return sales.withColumnsRenamed(SALES_HEADERS)
