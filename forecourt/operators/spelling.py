"""Normalisation of whitespace, case and spelling variants in text columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import arg_max, percent
from forecourt.functions.names import column
from forecourt.functions.text import category_case, fold, strip
from forecourt.operators.edits import ColumnEdit, apply_edits, with_statistics
from forecourt.operators.joins import Lookup
from forecourt.operators.reshape import aggregate_per_column, value_counts
from forecourt.runtime import checkpoint

# Columns averaging at least this many characters are treated as free text and keep their case.
FREE_TEXT_LENGTH = 25

# Maximum spelling mappings per column to inline in the query plan as a literal; larger mappings use a join.
INLINE_SPELLINGS = 32


def mean_length(text: Column | str) -> Column:
    """Return the mean character length of a column's trimmed values."""
    return F.avg(F.length(strip(column(text) if isinstance(text, str) else text)))


def strip_columns(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace. Blank strings become empty, and nulls are preserved."""
    return table.withColumns({name: strip(column(name)) for name in columns})


def standardize_text(
    table: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    track: bool = False,
    lengths: DataFrame | None = None,
) -> DataFrame:
    """Trim the columns and title-case those that are not free text, as determined per ``by`` group.

    Only case changes are tracked; trimming alone is not. Pass ``lengths``, the precomputed mean ``length``
    per group and ``column_name``, to avoid an extra scan.
    """
    if not columns:
        return table
    if lengths is None:
        lengths = aggregate_per_column(
            table, {name: [mean_length(name).alias("length")] for name in columns}, by
        )
    with_stats_df, mean_lengths = with_statistics(
        table, lengths, by, dict.fromkeys(columns, "length")
    )
    edits = {}
    for name in columns:
        text = column(name)
        normalised = F.when(
            F.lit(mean_lengths[name]) < FREE_TEXT_LENGTH, category_case(text)
        ).otherwise(text)
        edits[name] = ColumnEdit(normalised, normalised != text)
    return apply_edits(strip_columns(with_stats_df, columns), "text", edits, track)


def _group_spelling_variants(spellings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the normalised (``folded``) values that have multiple spellings.

    Each row includes the most frequent spelling (``commonest``) and the total row count (``cells``).
    """
    variants_df = spellings.groupBy(
        *by, "column_name", fold("value").alias("folded")
    ).agg(
        arg_max("value", "row_count").alias("commonest"),
        F.sum("row_count").alias("cells"),
        F.count("*").alias("spellings"),
    )
    return variants_df.filter("spellings > 1").drop("spellings")


def spelling_variants(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List the variants of each value that has multiple spellings, with their share of that value's rows."""
    counts_df = value_counts(table, columns)
    return (
        counts_df.withColumn("folded", fold("value"))
        .join(_group_spelling_variants(counts_df), ["column_name", "folded"])
        .select(
            "column_name",
            F.col("value").alias("spelling"),
            "folded",
            "row_count",
            percent(F.col("row_count"), "cells").alias("share_pct"),
            F.expr("value = commonest AS is_commonest"),
        )
    )


def _collect_small_spelling_maps(
    variants_df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, str]]:
    """Collect each column's map of normalised value to most frequent spelling, if it is small enough to inline."""
    map_sizes = dict(variants_df.groupBy("column_name").count().collect())
    spelling_maps = {
        name: {} for name in columns if map_sizes.get(name, 0) <= INLINE_SPELLINGS
    }
    for row in variants_df.filter(
        F.col("column_name").isin(list(spelling_maps))
    ).collect():
        spelling_maps[row.column_name][row.folded] = row.commonest
    return spelling_maps


def canonical_spelling(
    table: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    track: bool = False,
) -> DataFrame:
    """Trim the columns and replace values that differ only in case with their most frequent spelling.

    Unlike title-casing, this preserves ``VXQ450`` and maps ``cng`` to ``CNG``. Blank strings become null.
    """
    table = table.withColumns(
        {name: F.nullif(strip(column(name)), F.lit("")) for name in columns}
    )
    variants_df = checkpoint(
        _group_spelling_variants(value_counts(table, columns, by), by)
    )
    inline_maps = {} if by else _collect_small_spelling_maps(variants_df, columns)
    edits, temp_columns = {}, []
    for index, name in enumerate(columns):
        lookup_key = F.lower(column(name))
        if name in inline_maps:
            spelling_map = F.from_json(
                F.lit(json.dumps(inline_maps[name])), "map<string, string>"
            )
            canonical_col = F.try_element_at(spelling_map, lookup_key)
        else:
            canonical_col = f"_commonest{index}"
            temp_columns.append(canonical_col)
            mapping_df = variants_df.filter(F.col("column_name") == name)
            lookup = Lookup.of_stored(
                mapping_df.selectExpr(
                    *by, "folded AS _folded", f"commonest AS {canonical_col}"
                )
            )
            table = lookup.attach(
                table.withColumn("_folded", lookup_key), [*by, "_folded"]
            )
        new_value = F.coalesce(canonical_col, column(name))
        edits[name] = ColumnEdit(new_value, new_value != column(name))
    return apply_edits(table, "text", edits, track).drop("_folded", *temp_columns)
