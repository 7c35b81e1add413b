"""Load CSV files into a declared schema, matching columns by header name and inferring each file's date format."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.csv_fields import FIELD_TYPES
from forecourt.functions.dates import (
    FILE_DATE_FORMATS,
    ISO_DATE_PATTERN,
    parse_date_with_format,
)
from forecourt.functions.text import strip
from forecourt.operators.joins import Lookup
from forecourt.runtime import checkpoint
from forecourt.sources.csv_records import CsvFiles, get_field
from forecourt.sources.schemas import SALES_AMOUNTS, SALES_HEADERS, SCHEMAS


@dataclass(frozen=True)
class FileLoadResult:
    """Result of loading a set of CSV files.

    Attributes:
        rows: The loaded records: ``file``, ``record_no``, ``date_layout`` and the schema's columns.
        rejected: The rejected records from loaded files: ``file``, ``record_no``, ``reason`` and ``text``.
        files: One row per ``file``, with whether it was loaded (``is_used``) and its ``date_layout``.
    """

    rows: DataFrame
    rejected: DataFrame
    files: DataFrame


def _infer_date_formats(records: DataFrame) -> tuple[Lookup, Lookup]:
    """Return lookups of each file's ``date_layout`` and of the parsed ``day`` for each of its date strings.

    Picks the format that parses the most records, breaking ties by list order. The format is null if none matches.
    """
    # Files have few distinct dates, so aggregate first and parse each value once per format.
    candidates = F.array(
        *[parse_date_with_format(F.col("sale_date"), fmt) for fmt in FILE_DATE_FORMATS]
    )
    parsed = checkpoint(
        records.groupBy("file", "sale_date").count().withColumn("days", candidates)
    )
    match_counts = F.array(
        *[
            F.expr(f"sum(if(days[{i}] IS NULL, NULL, count))")
            for i in range(len(FILE_DATE_FORMATS))
        ]
    )
    best = parsed.groupBy("file").agg(
        F.array_position(match_counts, F.array_max(match_counts))
        .cast("int")
        .alias("best")
    )
    formats = best.select(
        "file",
        F.try_element_at(F.lit(list(FILE_DATE_FORMATS)), "best").alias("date_layout"),
    )
    dates = parsed.join(best, "file").select(
        "file", "sale_date", F.try_element_at("days", "best").alias("day")
    )
    return Lookup.of_stored(formats), Lookup.of_stored(dates)


def _find_header_position(name: str, own_export: bool) -> Column:
    aliases = (
        [SALES_HEADERS.get(name, name), name]
        if own_export
        else [SALES_HEADERS.get(name, name)]
    )
    return F.coalesce(
        *[F.nullif(F.array_position("names", alias), F.lit(0)) for alias in aliases]
    ).cast("int")


def load_files(
    files: CsvFiles,
    schema: StructType = SCHEMAS["vehicle_sales"],
    own_export: bool = False,
) -> FileLoadResult:
    """Load the files whose header contains the export name of every schema column.

    Duplicate header names resolve to the first occurrence. Amounts are cast to double because a cleaned export may
    contain an imputed median such as 7.5. Records are rejected if the date does not match the file's format or an
    amount is not numeric. Strings are unchanged. With ``own_export``, the output of this library's other jobs is
    also accepted: schema column names as headers, and ISO dates with a time suffix.
    """
    positions = F.array(
        *[_find_header_position(name, own_export) for name in schema.names]
    ).alias("places")
    valid_files = Lookup.of(
        files.headers.table.select("file", positions).filter(
            F.forall("places", F.isnotnull)
        )
    )
    raw_cols = {
        name: get_field(F.col("places")[index] - 1)
        for index, name in enumerate(schema.names)
    }
    raw_date = strip(raw_cols.get("sale_date", F.lit(None).cast("string")))
    raw_cols["sale_date"] = (
        F.regexp_replace(raw_date, rf"\A({ISO_DATE_PATTERN}) [\d:.]+\z", "$1")
        if own_export
        else raw_date
    )
    records = valid_files.attach(files.records, ["file"], "inner").withColumns(raw_cols)
    date_formats, parsed_dates = _infer_date_formats(records.filter("reason IS NULL"))

    amount_cols = [name for name in schema.names if name in SALES_AMOUNTS]
    reason = F.coalesce(
        "reason",
        F.when(F.isnotnull("sale_date") & F.isnull("day"), "bad_date"),
        *[
            F.when(~F.col(name).rlike(FIELD_TYPES["decimal"]), "bad_number")
            for name in amount_cols
        ],
    )
    validated = parsed_dates.attach(records, ["file", "sale_date"]).withColumn(
        "reason", reason
    )
    loaded = date_formats.attach(
        validated.filter("reason IS NULL"), ["file"]
    ).withColumn("sale_date", F.col("day"))
    typed_cols = [
        F.col(field.name).cast(
            "double" if field.name in amount_cols else field.dataType
        )
        for field in schema
    ]
    text = F.coalesce("text", F.to_json("fields")).alias("text")
    report = files.files.join(valid_files.table, "file", "left").join(
        date_formats.table, "file", "left"
    )
    return FileLoadResult(
        loaded.select("file", "record_no", "date_layout", *typed_cols),
        validated.filter("reason IS NOT NULL").select(
            "file", "record_no", "reason", text
        ),
        report.selectExpr("file", "places IS NOT NULL AS is_used", "date_layout"),
    )
