"""Ingest whole CSV files: sales exports and files with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.any_shape import clean_any_shape
from forecourt.runtime import run_in_parallel, new_staging_path, staging_scope
from forecourt.sources.csv_records import CsvFiles, get_field
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.sales_files import load_files
from forecourt.sources.tables import read_table
from forecourt.sources.task_files import write_binary_files


def _write_intake_outputs(
    out: OutputFolder,
    name: str,
    accepted_df: DataFrame,
    rejected_df: DataFrame,
    files_df: DataFrame,
) -> DataFrame:
    return run_in_parallel(
        out.spark,
        lambda: out.table(name, accepted_df),
        lambda: out.table("quarantine", rejected_df),
        lambda: out.table("files", files_df),
    )[0]


def run_csv_reading(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Read the CSV files at ``path`` without a schema, and return their fields with inferred column types.

    Writes the tables ``cells``, ``quarantine`` (rejected records and their reasons) and ``files`` (a per-file
    summary of columns and records).
    """
    out = OutputFolder(spark, output_dir)
    with staging_scope(spark):
        files = CsvFiles.read(spark, path)
        return _write_intake_outputs(
            out, "cells", files.cells(), files.rejected(), files.shapes()
        )


def run_sales_load(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Load the sales exports among the CSV files at ``path``, and return the sales with parsed dates.

    Writes the tables ``sales``, ``quarantine`` and ``files`` (each file's load status and date format).
    """
    out = OutputFolder(spark, output_dir)
    with staging_scope(spark):
        result = load_files(CsvFiles.read(spark, path))
        return _write_intake_outputs(
            out, "sales", result.rows, result.rejected, result.files
        )


def run_cleaning_each_file(
    spark: SparkSession,
    path: str,
    output_dir: str,
    id_columns: DataFrame | None = None,
    number_share: float = 1.0,
) -> DataFrame:
    """Clean each CSV file at ``path`` as a separate table in a single job, and return the cleaned cells.

    ``id_columns`` has at most one row per ``file_name``, giving the ``id_column`` to leave unchanged. Writes the
    tables ``cleaned``, ``column_roles``, ``audit_log``, ``quality_summary``, ``unreadable_numbers``, ``quarantine``
    and ``files``, each with a ``file`` column. See ``clean_any_shape`` for the steps.
    """
    out = OutputFolder(spark, output_dir)

    def restore_file_keys(df: DataFrame) -> DataFrame:
        return df.drop("file_id").withColumnsRenamed(
            {"layout": "file", "line_no": "record_no"}
        )

    with staging_scope(spark):
        files = CsvFiles.read(spark, path)
        layouts = files.headers.table.selectExpr(
            "file AS layout", "substring_index(file, '/', -1) file_name", "names"
        )
        if id_columns is not None:
            layouts = layouts.join(
                id_columns.select("file_name", "id_column"), "file_name", "left"
            )
        records = files.headers.attach(files.accepted(), ["file"], "inner").select(
            F.col("file").alias("layout"),
            F.lit(0).alias("file_id"),
            F.col("record_no").alias("line_no"),
            F.transform("names", lambda _, index: get_field(index)).alias("fields"),
        )
        result = clean_any_shape(records, layouts, number_share)
        return run_in_parallel(
            spark,
            lambda: _write_intake_outputs(
                out,
                "cleaned",
                restore_file_keys(result.cells),
                files.rejected(),
                files.shapes(),
            ),
            lambda: out.table("column_roles", restore_file_keys(result.columns)),
            lambda: out.table("audit_log", restore_file_keys(result.audit)),
            lambda: out.table("quality_summary", restore_file_keys(result.quality)),
            lambda: out.table(
                "unreadable_numbers", restore_file_keys(result.unreadable)
            ),
        )[0]


def _write_uploads_to_dir(spark: SparkSession, data_dir: str) -> str:
    """Write each upload unchanged as ``<file_id>.csv`` in a new directory, and return the directory path."""
    upload_dir = OutputFolder.fresh(spark, "uploaded-files").root
    uploads = read_table(spark, data_dir, "upload_files")
    write_binary_files(
        uploads.selectExpr(
            "concat(file_id, '.csv') AS name", "binary(content) AS content"
        ),
        upload_dir,
    )
    return upload_dir


def _replace_path_with_file_id(df: DataFrame) -> DataFrame:
    file_id = F.substring_index(F.substring_index("file", "/", -1), ".", 1).cast(
        "bigint"
    )
    return df.select(file_id.alias("file_id"), *df.drop("file").columns)


def read_any_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field in the uploaded files with its column name and inferred type."""
    return _replace_path_with_file_id(
        run_csv_reading(
            spark,
            _write_uploads_to_dir(spark, data_dir),
            new_staging_path(spark, "csv-cells"),
        )
    )


def load_sales_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales from the uploaded files, parsing dates in each file's own format."""
    return _replace_path_with_file_id(
        run_sales_load(
            spark,
            _write_uploads_to_dir(spark, data_dir),
            new_staging_path(spark, "sales-files"),
        )
    )


def clean_each_upload_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each uploaded file independently, using the ID column its uploader specified, and return the cells."""
    uploads = read_table(spark, data_dir, "upload_files")
    id_columns = uploads.selectExpr("concat(file_id, '.csv') AS file_name", "id_column")
    path = _write_uploads_to_dir(spark, data_dir)
    output_dir = new_staging_path(spark, "clean-each-file")
    return _replace_path_with_file_id(
        run_cleaning_each_file(spark, path, output_dir, id_columns)
    )
