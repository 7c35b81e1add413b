"""CSV upload ingestion: load the files, track the outcome of every line, and clean the data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.measures import total
from forecourt.operators import kpis
from forecourt.operators.any_shape import clean_any_shape
from forecourt.operators.cleaning import clean
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import with_row_number
from forecourt.operators.uploads import Uploads
from forecourt.plans.cleaning import SALES_SETTINGS, read_export, run_cleaning
from forecourt.runtime import run_in_parallel, new_staging_path, stage, staging_scope
from forecourt.sources import filesystem
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SALES_COLUMNS
from forecourt.sources.store import VersionedStore
from forecourt.sources.tables import read_table

# Minimum fraction of numeric values for a column in a manually entered upload to be inferred as numeric.
UPLOAD_NUMERIC_THRESHOLD = 0.95

# Marker file in each stage's folder, holding the fingerprint of the uploads the stage finished processing.
_STAGE_COMPLETION_MARKER = "_FINISHED_FOR"


def _select_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason != 'empty_line'").select(
        "file_id", "line_no", "reason", "line_text"
    )


def _materialize_parsed_lines(lines: DataFrame) -> DataFrame:
    """Materialize parsed lines because they are read twice. Only rejected lines need their raw text."""
    return stage(
        lines.withColumn("line_text", F.expr("if(reason IS NULL, NULL, line_text)"))
    )


def _load_uploads(lines: DataFrame, out: OutputFolder) -> DataFrame:
    uploads = Uploads(lines)
    with staging_scope(out.spark):
        parsed = _materialize_parsed_lines(uploads.sales_lines())
        return run_in_parallel(
            out.spark,
            lambda: out.table(
                "sales", parsed.filter("reason IS NULL").drop("reason", "line_text")
            ),
            lambda: out.table("quarantine", _select_rejected_lines(parsed)),
            lambda: out.table("files", uploads.header_drift()),
        )[0]


def run_load(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load uploaded lines into the sales schema and return the accepted rows.

    Writes the tables ``sales``, ``quarantine`` (each rejected line with its reason) and ``files`` (the
    missing and unexpected columns in each header).
    """
    return _load_uploads(lines, OutputFolder(lines.sparkSession, output_dir))


def run_incremental_load(
    lines: DataFrame, store_dir: str, max_files: int | None = None
) -> VersionedStore:
    """Load the files not yet in the store, optionally limited to the first ``max_files``.

    A file's rows, rejected lines and completion record are committed atomically, so an interrupted run
    can resume without losing or duplicating rows. Input files must be complete.
    Use ``accumulated`` on the returned store to read the tables described in ``run_load``.
    """
    store = VersionedStore(lines.sparkSession, store_dir)
    loaded_files = store.accumulated("files", StructType([lines.schema["file_id"]]))
    pending_files = (
        lines.select("file_id").distinct().join(loaded_files, "file_id", "left_anti")
    )
    if max_files is not None:
        pending_files = (
            with_row_number(pending_files, ["file_id"])
            .filter(F.col("position") <= max_files)
            .drop("position")
        )
    pending_lookup = Lookup.of(pending_files)
    if store.last_number() < 0 or not pending_lookup.table.isEmpty():
        with store.commit() as commit_folder:
            _load_uploads(
                pending_lookup.attach(lines, ["file_id"], "inner"), commit_folder
            )
    store.compact(["sales", "quarantine", "files"])
    return store


def run_uploads_to_dashboard(lines: DataFrame, output_dir: str) -> DataFrame:
    """Load the uploads, clean them as one dataset, and return the dashboard KPIs.

    The stages write to the folders ``load``, ``clean`` and ``dashboard``. A rerun with the same
    output folder skips completed stages unless the uploads have changed.
    """
    out = OutputFolder(lines.sparkSession, output_dir)
    fingerprint = str(
        lines.agg(F.sum(F.xxhash64(*lines.columns).cast("decimal(20)"))).first()[0]
    )

    def run_or_reuse_stage(
        stage_name: str, table_name: str, stage_fn: Callable[[OutputFolder], object]
    ) -> DataFrame:
        folder = OutputFolder(out.spark, out.path(stage_name))
        marker_path = folder.path(_STAGE_COMPLETION_MARKER)
        if (
            not filesystem.exists(out.spark, marker_path)
            or filesystem.read_text(out.spark, marker_path) != fingerprint
        ):
            filesystem.write_text(out.spark, marker_path, "")
            stage_fn(folder)
            filesystem.write_text(out.spark, marker_path, fingerprint)
        return out.spark.read.parquet(folder.path(f"{table_name}.parquet"))

    sales = _select_sales_with_id(
        run_or_reuse_stage("load", "sales", lambda folder: _load_uploads(lines, folder))
    )
    cleaned = run_or_reuse_stage(
        "clean",
        "sales",
        lambda folder: folder.table(
            "sales", run_cleaning(sales, SALES_SETTINGS, folder.root).cleaned
        ),
    )
    region_kpis = kpis.region_kpis(kpis.totals(cleaned, "region", "brand"))
    return run_or_reuse_stage(
        "dashboard", "kpis", lambda folder: folder.table("kpis", region_kpis)
    )


def run_cleaning_any_uploads(
    lines: DataFrame, output_dir: str, number_share: float = UPLOAD_NUMERIC_THRESHOLD
) -> DataFrame:
    """Clean uploads with arbitrary schemas using ``clean_any_shape`` and return the cleaned cells.

    Writes the tables ``cleaned``, ``column_roles``, ``audit_log``, ``quality_summary``, ``quarantine`` (lines that
    do not match their header) and ``unreadable_numbers``.
    """
    out = OutputFolder(lines.sparkSession, output_dir)
    with staging_scope(out.spark):
        records, layouts = Uploads(lines).by_layout()
        parsed = _materialize_parsed_lines(records)
        result = clean_any_shape(
            parsed.filter("reason IS NULL").drop("reason", "line_text"),
            layouts,
            number_share,
        )
        return run_in_parallel(
            out.spark,
            lambda: out.table("cleaned", result.cells),
            lambda: out.table("column_roles", result.columns),
            lambda: out.table("audit_log", result.audit),
            lambda: out.table("quality_summary", result.quality),
            lambda: out.table("quarantine", _select_rejected_lines(parsed)),
            lambda: out.table("unreadable_numbers", result.unreadable),
        )[0]


def _select_sales_with_id(sales: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return sales.filter("sale_id IS NOT NULL").select(*keep, *SALES_COLUMNS)


def csv_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads into the sales schema, quarantining malformed lines."""
    return run_load(
        read_table(spark, data_dir, "export_lines"), new_staging_path(spark, "uploads")
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with its rejection reason, so the sender can correct it."""
    lines = Uploads(read_table(spark, data_dir, "export_lines")).sales_lines()
    return _select_rejected_lines(_materialize_parsed_lines(lines.drop(*SALES_COLUMNS)))


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-file manifest of line counts by outcome, header drift and duplicate uploads."""
    return Uploads(read_table(spark, data_dir, "export_lines")).manifest()


def csv_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and cleaning role of each column in each uploaded file."""
    return Uploads(read_table(spark, data_dir, "export_lines")).column_roles()


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the inventory to CSV and read it back, including remarks with special characters."""
    return OutputFolder.fresh(spark, "stock-export").csv(
        "stock", read_export(spark, data_dir, "dealer_stock_raw")
    )


def resumable_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the files, resume to load the rest, and return the stored totals per file."""
    lines = read_table(spark, data_dir, "export_lines")
    store_dir = new_staging_path(spark, "upload-store")
    run_incremental_load(
        lines, store_dir, max_files=lines.select("file_id").distinct().count() // 2
    )
    return (
        run_incremental_load(lines, store_dir)
        .accumulated("sales")
        .groupBy("file_id")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_distinct("sale_id").alias("distinct_sales"),
            total("revenue").alias("total_revenue"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def csv_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the uploaded files, then compute the dashboard KPIs."""
    return run_uploads_to_dashboard(
        read_table(spark, data_dir, "export_lines"),
        new_staging_path(spark, "upload-dashboard"),
    )


def clean_any_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the uploads without a predefined schema and return one row per cell of each retained line."""
    return run_cleaning_any_uploads(
        read_table(spark, data_dir, "export_lines"),
        new_staging_path(spark, "clean-csv"),
    )


def clean_each_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each uploaded file independently and report its data quality before and after."""
    parsed = _materialize_parsed_lines(
        Uploads(read_table(spark, data_dir, "export_lines")).sales_lines()
    )
    result = clean(
        _select_sales_with_id(parsed.filter("reason IS NULL"), keep=["file_id"]),
        SALES_SETTINGS,
        by=["file_id"],
    )
    cleaned = OutputFolder.fresh(spark, "clean-files").table("cleaned", result.rows)

    def select_metrics(snapshot: DataFrame, suffix: str) -> DataFrame:
        return snapshot.selectExpr(
            "file_id",
            f"row_count AS rows_{suffix}",
            f"missing_cells AS missing_{suffix}",
            f"duplicate_rows AS duplicates_{suffix}",
            f"inconsistent_text AS inconsistent_{suffix}",
            f"score AS score_{suffix}",
        )

    before, after = result.quality(rounded=False)
    revenue = cleaned.groupBy("file_id").agg(total("revenue").alias("revenue_after"))
    return (
        select_metrics(before, "before")
        .join(select_metrics(after, "after"), "file_id")
        .join(revenue, "file_id")
    )
