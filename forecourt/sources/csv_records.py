"""Parallel reader for CSV files of any schema and size, including multiline quoted fields.

Spark's reader either splits such fields or reads each file in a single task. This reader loads files as lines, in
blocks. The only parser state carried between lines is whether a quote is open, so each block is evaluated for both
initial states. Propagating the state across a file's blocks, one summary row each, then maps every line to a record.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.csv_fields import (
    FIELD_TYPES,
    has_unclosed_quote,
    split_fields,
    without_null_word,
)
from forecourt.operators.joins import Lookup
from forecourt.runtime import create_local_df, stage, staging_scope


def _decode_file_path(path: Column | str) -> Column:
    return F.url_decode(
        F.replace(F.regexp_replace(path, ":///", ":/"), F.lit("+"), F.lit("%2B"))
    ).alias("file")


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions, where ``opens[s]`` is a row's end state from state ``s`` (0 closed, 1 open).

    ``after`` and ``before`` hold the cumulative transition over ``window``, including and excluding the current row.
    """
    from_closed = F.col("opens")[0]
    from_open = F.col("opens")[1]
    transitions = transitions.withColumn(
        "flips", F.count_if(from_closed > from_open).over(window)
    )
    reset_offset = F.last(
        F.when(from_closed == from_open, from_closed - F.col("flips")), ignorenulls=True
    ).over(window)
    after = F.array(
        *[
            F.pmod(F.coalesce(reset_offset, F.lit(state)) + F.col("flips"), F.lit(2))
            for state in (0, 1)
        ]
    )
    transitions = transitions.withColumn("after", after.cast("array<int>")).drop(
        "flips", "opens"
    )
    return transitions.withColumn(
        "before", F.coalesce(F.lag("after").over(window), F.lit([0, 1]))
    )


def _assign_record_numbers(source: DataFrame) -> DataFrame:
    """Tag each line with its ``record_no``, whether it ``starts`` or ``ends`` the record, and ``is_closed``."""
    text = F.col("text")
    block_window = Window.partitionBy("file", "block").orderBy("line")
    lines = source.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
    )
    end_states = F.array(
        has_unclosed_quote(text), has_unclosed_quote(F.concat(F.lit('"'), text))
    ).cast("array<int>")
    transition = F.when(text.contains('"'), end_states).otherwise(F.lit([0, 1]))
    lines = _propagate_quote_state(lines.withColumn("opens", transition), block_window)
    is_nonempty = ~text.isin("", "\r")
    end_counts = F.array(
        *[
            F.count_if((F.col("after")[state] == 0) & is_nonempty).over(block_window)
            for state in (0, 1)
        ]
    )
    lines = stage(
        lines.withColumns(
            {"ended": end_counts, "is_last": F.lead("line").over(block_window).isNull()}
        )
    )

    file_window = Window.partitionBy("file")
    last_lines = lines.filter("is_last").selectExpr(
        "file", "block", "after AS opens", "ended"
    )
    blocks = _propagate_quote_state(last_lines, file_window.orderBy("block"))
    block_record_count = F.col("ended")[F.col("before")[0]]
    blocks = blocks.select(
        "file",
        "block",
        F.col("before")[0].alias("start"),
        (
            F.sum(block_record_count).over(file_window.orderBy("block"))
            - block_record_count
        ).alias("earlier"),
        F.sum(block_record_count).over(file_window).alias("records"),
    )
    numbered_lines = (
        Lookup.of(blocks)
        .attach(lines, ["file", "block"], "inner")
        .selectExpr(
            "file",
            "struct(block, line, text) AS part",
            "text",
            "before[start] = 0 AS starts",
            "after[start] = 0 AS ends",
            "earlier + ended[start] - int(ends) AS record_no",
            "record_no < records AS is_closed",
        )
    )
    return numbered_lines.filter(is_nonempty | ~F.col("starts"))


def _assemble_records(source: DataFrame) -> DataFrame:
    """Join lines into each record's ``text``. The header is record 0; an unclosed record keeps only its first line."""
    lines = _assign_record_numbers(source)
    key_cols = ["file", "record_no", "is_closed"]
    record_text = F.array_join(
        F.sort_array(F.collect_list("part"))["text"], "\n"
    ).alias("text")
    multiline_records = (
        lines.filter("is_closed AND NOT (starts AND ends)")
        .groupBy(key_cols)
        .agg(record_text)
    )
    records = (
        lines.filter("starts AND (ends OR NOT is_closed)")
        .select(*key_cols, "text")
        .union(multiline_records)
    )
    trimmed = F.expr(r"if(endswith(text, '\r'), left(text, length(text) - 1), text)")
    return records.withColumns({"file": _decode_file_path("file"), "text": trimmed})


def get_field(index: Column | int) -> Column:
    """Return the field at zero-based ``index``, or null if it is out of range or holds a null marker."""
    return without_null_word(F.get("fields", index))


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files, each with its own header.

    Attributes:
        files: One row per input ``file``, including empty files.
        headers: The column ``names`` of each file that has a header.
        records: The data records: ``file``, 1-based ``record_no``, ``fields`` and the rejection ``reason``, if any.
    """

    files: DataFrame
    headers: Lookup
    records: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Parse the files at ``path``. A byte-order mark and empty lines outside quotes are skipped.

        A record is rejected if it has an unclosed quote or more fields than the header.
        """
        source = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        files = create_local_df(
            spark, [[file] for file in source.inputFiles()], "file string"
        ).select(_decode_file_path("file"))
        with staging_scope(spark):
            records = _assemble_records(source).withColumn(
                "fields", split_fields(F.col("text"))
            )
            headers = Lookup.of(
                records.filter("record_no = 0 AND is_closed").selectExpr(
                    "file", "fields AS names"
                )
            )
            data_records = headers.attach(
                records.filter("record_no > 0 OR NOT is_closed"), ["file"]
            ).selectExpr(
                "file",
                "record_no",
                "fields",
                "CASE WHEN NOT is_closed THEN 'unclosed_quote'"
                " WHEN size(fields) > size(names) THEN 'too_many_fields' END AS reason",
                "if(reason IS NULL, NULL, text) AS text",
            )
            return cls(files, headers, stage(data_records, result=True))

    def accepted(self) -> DataFrame:
        """Return the ``file``, ``record_no`` and ``fields`` of well-formed records."""
        return self.records.filter("reason IS NULL").drop("reason", "text")

    def rejected(self) -> DataFrame:
        """Return the ``file``, ``record_no``, ``reason`` and ``text`` of malformed records."""
        return self.records.filter("reason IS NOT NULL").drop("fields")

    def shapes(self) -> DataFrame:
        """Return per-file counts of ``columns`` and of ``loaded`` and ``rejected`` records."""
        loaded_count = F.count_if(F.isnull("reason")).alias("loaded")
        rejected_count = F.count("reason").alias("rejected")
        record_counts = self.records.groupBy("file").agg(loaded_count, rejected_count)
        column_counts = self.headers.table.select(
            "file", F.size("names").alias("columns")
        )
        return (
            self.files.join(column_counts, "file", "left")
            .join(record_counts, "file", "left")
            .fillna(0)
        )

    def cells(self) -> DataFrame:
        """Unpivot accepted records by header ``position`` into ``column_name``, ``inferred_type`` and ``field_text``.

        Each file's column gets the first type that matches all its values: empty, boolean, integer, decimal or text.
        """
        values = self.accepted().select(
            "file", F.posexplode("fields").alias("index", "value")
        )
        type_matches = [
            F.when(F.bool_and(F.col("value").rlike(pattern)), dtype)
            for dtype, pattern in FIELD_TYPES.items()
        ]
        by_column = values.filter(
            without_null_word(F.col("value")).isNotNull()
        ).groupBy("file", "index")
        type_map = F.map_from_entries(F.collect_list(F.struct("index", "kind"))).alias(
            "kinds"
        )
        file_types = (
            by_column.agg(F.coalesce(*type_matches, F.lit("text")).alias("kind"))
            .groupBy("file")
            .agg(type_map)
        )
        typed = Lookup.of(self.headers.table.join(file_types, "file", "left")).attach(
            self.accepted(), ["file"], "inner"
        )
        return typed.select(
            "*", F.posexplode("names").alias("index", "column_name")
        ).select(
            "file",
            "record_no",
            (F.col("index") + 1).alias("position"),
            "column_name",
            F.coalesce(F.try_element_at("kinds", "index"), F.lit("empty")).alias(
                "inferred_type"
            ),
            get_field(F.col("index")).alias("field_text"),
        )

    def table(self) -> DataFrame:
        """Return accepted records as string columns. Headers must match; empty or duplicate names get an index."""
        headers = self.headers.table.select("names").distinct().take(2)
        if len(headers) != 1:
            raise ValueError(
                f"A header does not conform to the others: {headers}"
                if headers
                else "No file has a header"
            )
        name_counts = Counter(name.lower() for name in headers[0].names)
        names = [
            (
                name
                if name and name_counts[name.lower()] == 1
                else f"{name or '_c'}{index}"
            )
            for index, name in enumerate(headers[0].names)
        ]
        return self.accepted().select(
            [get_field(index).alias(name) for index, name in enumerate(names)]
        )
