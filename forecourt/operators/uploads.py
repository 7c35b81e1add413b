"""Parse CSV uploads stored one row per line, as ``file_id``, ``line_no`` and ``line_text``.

The lowest-numbered line of a file is its header, and headers vary between files. Headers are joined to the
lines as a lookup table, so lines are parsed within their partitions and no task has to collect a whole file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import (
    INTEGER,
    PLAIN_DECIMAL,
    has_odd_quotes,
    split_fields,
    without_null_word,
)
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import with_row_number
from forecourt.operators.roles import column_role_expr
from forecourt.runtime import checkpoint
from forecourt.sources.schemas import SALES_AMOUNTS, SALES_COLUMNS, SALES_HEADERS

# Rejection reasons in the order they are checked, mapped to their manifest column names.
REJECTION_REASONS = {
    "empty_line": "empty_lines",
    "bad_quotes": "bad_quotes",
    "bad_field_count": "bad_field_count",
    "bad_number": "bad_number",
}

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _parse_header(line: Column | str) -> Column:
    return split_fields(F.regexp_replace(line, _BYTE_ORDER_MARK, ""))


class Uploads:
    """Uploaded CSV lines and a lookup table of each file's header."""

    def __init__(self, lines: DataFrame):
        self.lines = lines
        header_keys = Lookup.of(
            lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
        )
        headers = header_keys.attach(lines, ["file_id", "line_no"], "inner")
        column_names = _parse_header("line_text").alias("names")
        self.headers = Lookup.of(
            headers.select("file_id", F.col("line_no").alias("header_no"), column_names)
        )

    def _data_lines(self, field_indexes: Column, *header_exprs: Column) -> DataFrame:
        """Return the data lines with their parsed ``fields`` and a rejection ``reason`` if malformed.

        ``field_indexes`` and ``header_exprs`` are evaluated once per file, from the header's ``names``.
        """
        enriched_headers = self.headers.table.select(
            "*", field_indexes.alias("places"), *header_exprs
        )
        headers = Lookup(enriched_headers, self.headers.fits_broadcast)
        line = F.col("line_text")
        reason = (
            F.when(line == "", "empty_line")
            .when(has_odd_quotes(line), "bad_quotes")
            .when(F.size("fields") != F.size("names"), "bad_field_count")
        )
        data_lines = headers.attach(self.lines, ["file_id"], "inner").filter(
            "line_no > header_no"
        )
        return data_lines.withColumn("fields", split_fields(line)).withColumn(
            "reason", reason
        )

    @staticmethod
    def _fields_as(column_names: list[str]) -> list[Column]:
        return [
            without_null_word(F.expr(f"get(fields, places[{i}])")).alias(name)
            for i, name in enumerate(column_names)
        ]

    def header_drift(self) -> DataFrame:
        """Return each file's missing and unexpected columns, relative to the expected sales header."""
        expected = list(SALES_HEADERS.values())
        return self.headers.table.select(
            "file_id",
            F.array_except(F.lit(expected), "names").alias("absent_columns"),
            F.filter("names", lambda name: ~name.isin(expected)).alias(
                "unknown_columns"
            ),
        )

    def sales_lines(self) -> DataFrame:
        """Parse each data line into the sales columns, with a rejection ``reason`` if it cannot be loaded.

        Columns are matched by header name: missing ones are null, and unknown or duplicate ones are ignored.
        Case and whitespace in strings are preserved.
        """
        expected = F.lit(list(SALES_HEADERS.values()))
        lines = self._data_lines(
            F.transform(
                expected, lambda name: (F.array_position("names", name) - 1).cast("int")
            )
        )
        parsed_df = lines.select(
            "file_id",
            "line_no",
            *self._fields_as(list(SALES_COLUMNS)),
            "reason",
            "line_text",
        )
        has_invalid_number = F.expr(
            " OR ".join(
                f"{name} NOT RLIKE r'{PLAIN_DECIMAL}'" for name in SALES_AMOUNTS
            )
        )
        validated_df = parsed_df.withColumn(
            "reason", F.coalesce("reason", F.when(has_invalid_number, "bad_number"))
        )
        amount_exprs = {
            name: F.expr(f"double(if(reason IS NULL, {name}, NULL))")
            for name in SALES_AMOUNTS
        }
        return validated_df.withColumns(amount_exprs)

    def by_layout(self) -> tuple[DataFrame, DataFrame]:
        """Parse files of any schema like ``sales_lines``, returning the lines and each ``layout``'s ``names``.

        A layout is a header's column names sorted alphabetically, and each line's ``fields`` are reordered to
        match. A header repeated within its file also gets a rejection ``reason``.
        """
        sorted_columns = F.sort_array(
            F.transform(
                "names", lambda name, index: F.struct(name, index.alias("index"))
            )
        )
        layout_hash = F.xxhash64(F.sort_array("names")).alias("layout")
        lines = self._data_lines(sorted_columns["index"], layout_hash)
        reason = F.coalesce(
            "reason",
            F.when(_parse_header("line_text") == F.col("names"), "repeated_header"),
        )
        fields = F.transform(
            "places", lambda index: without_null_word(F.get("fields", index))
        ).alias("fields")
        return (
            lines.select(
                "layout",
                "file_id",
                "line_no",
                fields,
                reason.alias("reason"),
                "line_text",
            ),
            self.headers.table.select(
                layout_hash, F.sort_array("names").alias("names")
            ).distinct(),
        )

    def column_roles(self) -> DataFrame:
        """Infer each file's column types from all their values, and derive each column's role."""
        fields = F.posexplode(F.when(F.isnull("reason"), F.col("fields"))).alias(
            "index", "field"
        )
        value = without_null_word(F.col("field"))
        column_stats = (
            self._data_lines(F.array())
            .select("file_id", fields)
            .groupBy("file_id", "index")
            .agg(
                F.count(value).alias("filled"),
                F.count_if(value.isNull()).alias("missing"),
                F.bool_and(value.rlike(INTEGER)).alias("all_integers"),
                F.bool_and(value.rlike(PLAIN_DECIMAL)).alias("all_decimals"),
            )
        )
        inferred_type = F.expr(
            "CASE WHEN filled = 0 THEN 'empty' WHEN all_integers THEN 'integer' "
            "WHEN all_decimals THEN 'decimal' ELSE 'text' END"
        )
        header_columns = self.headers.table.select(
            "file_id", F.posexplode("names").alias("index", "column_name")
        )
        return (
            header_columns.join(column_stats, ["file_id", "index"], "left")
            .fillna(0, ["filled", "missing"])
            .select(
                "file_id",
                F.expr("index + 1 AS position"),
                "column_name",
                "filled",
                "missing",
                inferred_type.alias("inferred_type"),
                column_role_expr("column_name", inferred_type == "text").alias("role"),
            )
        )

    def resent_files(self) -> DataFrame:
        """Find files that duplicate, line for line, a file with a lower ``file_id`` (returned as ``same_as_file``).

        A cheap, order-independent fingerprint selects candidates. Only their lines are then numbered and
        hashed with SHA-256. Both fingerprints support partial aggregation, so they scale to any file size.
        """
        unordered_fingerprints = self.lines.groupBy("file_id").agg(
            F.expr(
                "struct(count(*), sum(CAST(xxhash64(line_text) AS decimal(20)))) AS fingerprint"
            )
        )
        candidates = Lookup.of(
            _find_duplicate_files(unordered_fingerprints).select("file_id")
        )
        numbered_lines = with_row_number(
            candidates.attach(self.lines, ["file_id"], "inner"),
            ["line_no"],
            by=["file_id"],
        )
        digests = numbered_lines.selectExpr(
            "file_id", "sha2(concat(position, ':', line_text), 256) AS digest"
        )
        xor_aggs_sql = ", ".join(
            f"bit_xor(bigint(conv(substr(digest, {1 + 15 * i}, 15), 16, 10)))"
            for i in range(4)
        )
        ordered_fingerprints = digests.groupBy("file_id").agg(
            F.expr(f"array({xor_aggs_sql}) AS fingerprint")
        )
        return (
            _find_duplicate_files(ordered_fingerprints)
            .filter("file_id > original")
            .selectExpr("file_id", "original AS same_as_file")
        )

    def manifest(self) -> DataFrame:
        """Summarize each file: loaded and rejected line counts, header drift, and the file it duplicates, if any."""
        rejection_counts = [
            F.expr(f"count_if(reason = '{reason}') AS {name}")
            for reason, name in REJECTION_REASONS.items()
        ]
        line_counts = (
            self.sales_lines()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("data_lines"),
                *rejection_counts,
                F.expr("count_if(reason IS NULL) AS loaded"),
            )
        )
        files = self.header_drift().join(line_counts, "file_id", "left").fillna(0)
        drift_counts = [
            F.size(name).alias(name) for name in ("absent_columns", "unknown_columns")
        ]
        return files.join(self.resent_files(), "file_id", "left").select(
            *line_counts.columns, *drift_counts, "same_as_file"
        )


def _find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that share a ``fingerprint``, with each group's lowest ``file_id`` as ``original``."""
    files = checkpoint(files)
    fingerprint_groups = files.groupBy("fingerprint").agg(
        F.min("file_id").alias("original"), F.count("*").alias("files")
    )
    return Lookup.of(fingerprint_groups.filter("files > 1")).attach(
        files, ["fingerprint"], "inner"
    )
