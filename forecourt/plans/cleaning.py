"""Clean manually entered exports, either end to end or one step at a time."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.measures import percent, total
from forecourt.functions.text import fold
from forecourt.operators import spelling, validity
from forecourt.operators.cleaning import (
    CleaningResult,
    CleaningSettings,
    clean,
    standardize,
)
from forecourt.operators.date_columns import is_mostly_day_first, parse_dates
from forecourt.operators.duplicates import (
    OCCURRENCE_COUNT_COL,
    deduplicate_with_counts,
    summarize_deduplication,
)
from forecourt.operators.edits import (
    build_change_report,
    count_changes_per_row,
    drop_change_columns,
)
from forecourt.operators.faults import FaultRates, inject_faults
from forecourt.operators.imputation import impute
from forecourt.operators.missing import (
    find_columns_with_nulls,
    null_counts,
    nullify_missing_markers,
)
from forecourt.operators.roles import guess_id_column, infer_types
from forecourt.runtime import run_in_parallel, new_staging_path, stage, staging_scope
from forecourt.sources.csv_records import CsvFiles
from forecourt.sources.outputs import OutputFolder
from forecourt.sources.schemas import SALES_AMOUNTS, SALES_CATEGORIES
from forecourt.sources.tables import read_table, with_export_headers

SALES_SETTINGS = CleaningSettings(
    id_column="sale_id",
    rules={
        "units_sold": "positive",
        "discount_pct": "non_negative",
        "unit_price": "positive",
    },
    formulas={"revenue": "units_sold * unit_price * (1 - discount_pct / 100)"},
)
DAY_FIRST_SALES_SETTINGS = replace(SALES_SETTINGS, spelling="commonest", day_first=True)
STOCK_SETTINGS = CleaningSettings(
    id_column="stock_id",
    formulas={"stock_value": "units_on_hand * unit_cost"},
    dates="timestamp",
)


@dataclass(frozen=True)
class CleaningOutputs:
    """The cleaned DataFrame with its audit log and quality summary."""

    cleaned: DataFrame
    audit: DataFrame
    summary: DataFrame


def run_cleaning(
    df: DataFrame, settings: CleaningSettings, output_dir: str
) -> CleaningOutputs:
    """Clean a DataFrame of any schema and write the result and its reports.

    Writes ``cleaned.csv``, ``audit_log.csv``, ``audit_log.txt``, ``quality_summary.csv`` and
    ``missing_by_column.csv``.
    """
    out = OutputFolder(df.sparkSession, output_dir)
    with staging_scope(out.spark):
        result = clean(df, settings, reported=True)
        (audit, summary), cleaned_df, _ = run_in_parallel(
            out.spark,
            lambda: _write_audit_and_summary(result, out),
            lambda: out.csv("cleaned", result.rows),
            lambda: out.report(
                "missing_by_column",
                find_columns_with_nulls(result.source, result.profile),
                "position",
            ),
        )
    return CleaningOutputs(cleaned_df, audit, summary)


def run_csv_cleaning(
    spark: SparkSession, path: str, settings: CleaningSettings, output_dir: str
) -> CleaningOutputs:
    """Clean CSV files that share a header, inferring their schema.

    In addition to the ``run_cleaning`` outputs, writes the inferred ``column_types.csv`` and a ``quarantine`` table of
    malformed records. A column is numeric only if all its values are, so casting loses no values. If the settings
    have no ID column, it is inferred from the column names.
    """
    out = OutputFolder(spark, output_dir)
    with staging_scope(spark):
        files = CsvFiles.read(spark, path)
        raw_df = files.table()
        settings = replace(
            settings, id_column=settings.id_column or guess_id_column(raw_df.columns)
        )
        typed_df, column_types = infer_types(raw_df, keep_as_text=[settings.id_column])
        return run_in_parallel(
            spark,
            lambda: run_cleaning(typed_df, settings, output_dir),
            lambda: out.report("column_types", column_types),
            lambda: out.table("quarantine", files.rejected()),
        )[0]


def run_messy_export(
    sales: DataFrame, output_dir: str, rates: FaultRates | None = None, seed: int = 42
) -> DataFrame:
    """Write a deliberately faulty copy of the sales as ``messy_sales.csv``, with counts of its faults."""
    out = OutputFolder(sales.sparkSession, output_dir)
    messy_df = stage(inject_faults(sales, rates, seed))
    run_in_parallel(
        out.spark,
        lambda: out.csv("messy_sales", with_export_headers(messy_df)),
        lambda: out.report("nulls_by_column", null_counts(messy_df)),
        lambda: out.report(
            "repeated_rows", summarize_deduplication(deduplicate_with_counts(messy_df))
        ),
    )
    return messy_df


def _write_audit_and_summary(
    result: CleaningResult, out: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    audit, summary = run_in_parallel(
        out.spark,
        lambda: out.report("audit_log", result.audit(), "seq"),
        lambda: out.report("quality_summary", result.summary(), "position"),
    )
    entries, metrics = run_in_parallel(out.spark, audit.collect, summary.collect)
    score = max(metrics, key=lambda metric: metric.position)
    lines = [
        f"{entry.seq:>3}. {entry.message}"
        for entry in sorted(entries, key=lambda entry: entry.seq)
    ]
    lines += [
        "",
        f"Quality score (0 to 100): {score.before_value} before, {score.after_value} after",
        "",
    ]
    out.text("audit_log.txt", "\n".join(lines))
    return audit, summary


def _report_changes(tracked: DataFrame, label: str) -> None:
    OutputFolder.fresh(tracked.sparkSession, label).report(
        "changes", build_change_report(tracked)
    )


def read_export(
    spark: SparkSession, data_dir: str, name: str = "vehicle_sales_raw"
) -> DataFrame:
    """Read a table from ``data_dir`` and replace missing-value markers with null."""
    return nullify_missing_markers(read_table(spark, data_dir, name))


def _read_raw_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    amounts = read_table(spark, data_dir, "vehicle_sales_raw").select(
        "sale_id", *SALES_AMOUNTS
    )
    return nullify_missing_markers(amounts, SALES_AMOUNTS)


def _read_stock_text_columns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    stock = read_export(spark, data_dir, "dealer_stock_raw")
    text_columns = STOCK_SETTINGS.roles(stock).texts
    return stock.select("stock_id", *text_columns), text_columns


def clean_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales export with the default settings: title case and month-first dates."""
    raw_sales = read_table(spark, data_dir, "vehicle_sales_raw")
    return run_cleaning(
        raw_sales, SALES_SETTINGS, new_staging_path(spark, "clean-sales")
    ).cleaned


def clean_sales_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales export using day-first dates and each value's most frequent spelling."""
    raw_sales = read_table(spark, data_dir, "vehicle_sales_raw")
    return run_cleaning(
        raw_sales, DAY_FIRST_SALES_SETTINGS, new_staging_path(spark, "clean-sales")
    ).cleaned


def clean_sales_missing_as_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales export, labeling missing categories ``Nan`` instead of imputing them."""
    settings = replace(SALES_SETTINGS, missing_as_category=True)
    return clean(read_table(spark, data_dir, "vehicle_sales_raw"), settings).rows


def clean_stock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the inventory export, with rules from the ``validity_rules`` table."""
    rules = validity.get_table_rules(
        read_table(spark, data_dir, "validity_rules"), "dealer_stock_raw"
    )
    stock = read_table(spark, data_dir, "dealer_stock_raw")
    return run_cleaning(
        stock,
        replace(STOCK_SETTINGS, rules=rules),
        new_staging_path(spark, "clean-stock"),
    ).cleaned


def cleaning_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning steps applied to the sales export, in order, with the number of values affected."""
    result = clean(
        read_table(spark, data_dir, "vehicle_sales_raw"), SALES_SETTINGS, reported=True
    )
    audit, _ = _write_audit_and_summary(result, OutputFolder.fresh(spark, "audit-log"))
    return audit


def quality_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report six data quality metrics for the sales export before and after cleaning."""
    result = clean(read_table(spark, data_dir, "vehicle_sales_raw"), SALES_SETTINGS)
    return OutputFolder.fresh(spark, "quality-summary").report(
        "quality_summary", result.summary(), "position"
    )


def cleaning_impact_on_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's sales count and revenue before and after cleaning."""
    raw_sales = read_export(spark, data_dir)
    brand_key = F.coalesce(fold("brand"), F.lit("(missing)")).alias("brand_key")

    def select_metrics(sales: DataFrame, name: str) -> DataFrame:
        return sales.selectExpr(
            "brand", f"1 AS rows_{name}", f"double(revenue) AS revenue_{name}"
        )

    after_df = select_metrics(clean(raw_sales, SALES_SETTINGS).rows, "after")
    combined_df = select_metrics(raw_sales, "before").unionByName(
        after_df, allowMissingColumns=True
    )
    agg_exprs = [
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "revenue_before", "revenue_after")
    ]
    change_pct = percent(F.expr("revenue_after - revenue_before"), "revenue_before")
    return (
        combined_df.groupBy(brand_key)
        .agg(*agg_exprs)
        .withColumn("change_pct", change_pct)
    )


def messy_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject common data entry errors into the booked sales."""
    return run_messy_export(
        read_table(spark, data_dir, "vehicle_sales"),
        new_staging_path(spark, "messy-export"),
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the sales export."""
    deduplicated_df = stage(deduplicate_with_counts(read_export(spark, data_dir)))
    OutputFolder.fresh(spark, "duplicates").report(
        "removed_rows", summarize_deduplication(deduplicated_df)
    )
    return deduplicated_df.drop(OCCURRENCE_COUNT_COL)


def drop_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales export rows that differ only in spelling or date format."""
    standardized = standardize(
        read_table(spark, data_dir, "vehicle_sales_raw"), SALES_SETTINGS
    )
    OutputFolder.fresh(spark, "near-duplicates").report(
        "audit_log", standardized.audit(), "seq"
    )
    return standardized.rows_with_origin()


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the inventory's text columns and title-case short categories. IDs and free text keep their case."""
    stock, text_columns = _read_stock_text_columns(spark, data_dir)
    tracked = spelling.standardize_text(stock, text_columns, track=True)
    _report_changes(tracked, "standardize-text")
    return drop_change_columns(tracked)


def canonical_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each category in the sales export to its most frequent spelling."""
    categories = read_export(spark, data_dir).select("sale_id", *SALES_CATEGORIES)
    return spelling.canonical_spelling(categories, SALES_CATEGORIES)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each date in the sales export as both month-first and day-first."""
    dates = read_export(spark, data_dir).selectExpr(
        "sale_id",
        "sale_date AS date_text",
        "sale_date AS month_first",
        "sale_date AS day_first",
    )
    tracked = parse_dates(
        parse_dates(dates, ["day_first"], day_first=True), ["month_first"], track=True
    )
    _report_changes(tracked, "mixed-dates")
    return drop_change_columns(
        tracked.withColumn("unparsed", count_changes_per_row(tracked) > 0)
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the inventory's free-form dates, keeping the original strings alongside them.

    Ambiguous dates use the day/month order of the majority of unambiguous dates.
    """
    stock = read_export(spark, data_dir, "dealer_stock_raw")
    date_columns = STOCK_SETTINGS.roles(stock).dates
    dates = stock.selectExpr(
        "stock_id",
        *[expr for name in date_columns for expr in (f"{name} AS {name}_text", name)],
    )
    tracked = parse_dates(
        dates,
        date_columns,
        "free_form",
        is_mostly_day_first(stock, date_columns),
        track=True,
    )
    _report_changes(tracked, "free-form-dates")
    return drop_change_columns(
        tracked.withColumn("unparsed_values", count_changes_per_row(tracked))
    )


def null_invalid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sales export amounts that violate a configured rule with null."""
    rules = validity.get_table_rules(
        read_table(spark, data_dir, "validity_rules"), "vehicle_sales_raw"
    )
    tracked = validity.null_invalid_numbers(
        _read_raw_amounts(spark, data_dir), rules, track=True
    )
    _report_changes(tracked, "invalid-numbers")
    return drop_change_columns(
        tracked.withColumn("nulled_values", count_changes_per_row(tracked))
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts in the sales export with each column's exact median."""
    tracked = impute(
        _read_raw_amounts(spark, data_dir), numbers=SALES_AMOUNTS, track=True
    )
    _report_changes(tracked, "impute-median")
    return drop_change_columns(
        tracked.withColumn("filled_values", count_changes_per_row(tracked))
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing text values in the inventory with each column's mode."""
    stock, text_columns = _read_stock_text_columns(spark, data_dir)
    tracked = impute(stock, texts=text_columns, track=True)
    _report_changes(tracked, "impute-mode")
    return drop_change_columns(
        tracked.withColumn("filled_values", count_changes_per_row(tracked))
    )


def recompute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's booked and recomputed revenue, flagging mismatches."""
    amounts = _read_raw_amounts(spark, data_dir).withColumn(
        "booked_revenue", F.col("revenue")
    )
    tracked = validity.recompute_columns(amounts, SALES_SETTINGS.formulas, track=True)
    _report_changes(tracked, "recompute-revenue")
    return tracked.select(
        "sale_id",
        "booked_revenue",
        "revenue",
        (count_changes_per_row(tracked) > 0).alias("corrected"),
    )
