"""End-to-end cleaning pipeline for a DataFrame with any schema.

1. Drop duplicate rows.
2. Standardise text.
3. Parse dates.
4. Drop duplicates introduced by steps 2 and 3.
5. Replace invalid numbers with null.
6. Impute missing values with the median or mode.
7. Recompute derived columns.

Full rows are shuffled only in steps 1 and 4. Both results are materialised, and all statistics, audit
counts and quality metrics are computed from them, so the input is scanned once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import total
from forecourt.functions.names import column
from forecourt.operators import quality
from forecourt.operators.date_columns import DATE_PARSERS, parse_dates
from forecourt.operators.duplicates import OCCURRENCE_COUNT_COL, deduplicate_with_counts
from forecourt.operators.edits import (
    CHANGE_SCHEMA,
    ChangeCount,
    count_changes,
    deduplicate_tracked_rows,
    track_row_changes,
    get_row_step_count,
    drop_change_columns,
)
from forecourt.operators.imputation import compute_fill_values, impute
from forecourt.operators.missing import (
    MISSING_TEXT,
    null_counts,
    nullify_missing_markers,
)
from forecourt.operators.reshape import value_counts
from forecourt.operators.roles import Roles
from forecourt.operators.spelling import (
    canonical_spelling,
    mean_length,
    standardize_text,
)
from forecourt.operators.validity import null_invalid_numbers, recompute_columns
from forecourt.runtime import create_local_df, stage

SPELLING_STRATEGIES = {"title": standardize_text, "commonest": canonical_spelling}

_AUDIT_MESSAGES = {
    "load": "Read {affected} rows",
    "dedup_raw": "Dropped {affected} repeated rows",
    "text": "Respelled {affected} values of '{column_name}'",
    "dates": "Read '{column_name}' as dates; {affected} values were unreadable and became null",
    "dedup_standardized": "Dropped {affected} rows that standardising showed to be repeats",
    "invalid": "Turned {affected} impossible values of '{column_name}' into null",
    "median": "Filled {affected} gaps in '{column_name}' with its median, {fill_number}",
    "mode": "Filled {affected} gaps in '{column_name}' with its commonest value, '{fill_text}'",
    "recompute": "Recomputed '{column_name}', which corrected {affected} rows",
}
_ALWAYS_LOGGED_STEPS = ("load", "dates")


@dataclass(frozen=True)
class CleaningSettings:
    """Cleaning configuration for one type of export. Column roles are detected automatically.

    Attributes:
        id_column: Identifier column that no step modifies.
        rules: Validation rule per column, either ``positive`` or ``non_negative``.
        formulas: Column or SQL expression for each derived column.
        spelling: ``title`` for title case, or ``commonest`` for each value's most frequent spelling.
        dates: ``date`` for the five fixed formats, ``timestamp`` to also allow a time component, or
            ``free_form`` for any common date format.
        day_first: Whether to parse 09-04-2025 as 9 April rather than 4 September.
        missing_as_category: Treat missing text as a separate category, ``Nan``, instead of imputing
            it. These cells no longer count as missing, which inflates the quality score.
    """

    id_column: str | None = None
    rules: Mapping[str, str] = field(default_factory=dict)
    formulas: Mapping[str, Column | str] = field(default_factory=dict)
    spelling: str = "title"
    dates: str = "date"
    day_first: bool = False
    missing_as_category: bool = False

    def __post_init__(self):
        for name, choices in (
            ("spelling", SPELLING_STRATEGIES),
            ("dates", DATE_PARSERS),
        ):
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")

    def roles(self, df: DataFrame, by: Sequence[str] = ()) -> Roles:
        """Detect the column roles of ``df``, excluding the ID and grouping columns."""
        return Roles.detect(df.schema, exclude=[self.id_column, *by])


@dataclass(frozen=True)
class CleaningResult:
    """The output of some or all cleaning steps. Reports are computed on demand.

    Attributes:
        source: Distinct input rows with their occurrence counts.
        tracked: Output rows with the change-tracking columns from every step.
        by: Grouping columns. Each group was cleaned independently.
        profile: The ``null_counts`` and row counts of ``source``. None unless ``reported``, as are the next two.
        values: The ``value_counts`` of the categorical columns before imputation.
        changes: Change counts for each step.
    """

    source: DataFrame
    tracked: DataFrame
    by: tuple[str, ...]
    profile: DataFrame | None = None
    values: DataFrame | None = None
    changes: Sequence[ChangeCount] | None = None

    @property
    def rows(self) -> DataFrame:
        """The cleaned rows, without change-tracking columns."""
        return drop_change_columns(self.tracked)

    def rows_with_origin(self) -> DataFrame:
        """Return the cleaned rows with ``source_rows``, the number of input rows merged into each."""
        return drop_change_columns(
            self.tracked.withColumn("source_rows", get_row_step_count("load"))
        )

    def quality(self, rounded: bool = True) -> tuple[DataFrame, DataFrame]:
        """Return the data quality snapshots before and after cleaning."""
        before_df = quality.compute_quality_snapshot(
            self.source, self.by, rounded, _known_input_stats(self)
        )
        return before_df, quality.compute_quality_snapshot(
            self.rows, self.by, rounded, _known_output_stats(self)
        )

    def summary(self) -> DataFrame:
        """Compare the six quality metrics before and after cleaning. Requires an ungrouped result."""
        self._require_whole()
        return quality.compare_snapshots(*self.quality())

    def audit(self) -> DataFrame:
        """Build the audit log, numbered by ``seq``. No-op steps are omitted, except ``load`` and ``dates``."""
        self._require_whole()
        changes = self.changes or count_changes(self.tracked)
        logged_changes = [
            change
            for change in changes
            if change.affected or change.step in _ALWAYS_LOGGED_STEPS
        ]
        entries = [
            (seq, *change, _AUDIT_MESSAGES[change.step].format_map(change._asdict()))
            for seq, change in enumerate(logged_changes, 1)
        ]
        return create_local_df(
            self.tracked.sparkSession,
            entries,
            f"seq int, {CHANGE_SCHEMA}, message string",
        )

    def _require_whole(self) -> None:
        if self.by:
            raise ValueError(
                "Each group of this table has figures of its own; use quality()"
            )


def _profile_table(source_df: DataFrame, text_exprs: Mapping[str, Column]) -> DataFrame:
    """Compute per-column ``null_counts``, the mean ``length`` of ``text_exprs`` and row counts in a single pass."""

    def build_aggregations(name: str) -> list[Column]:
        length = (
            mean_length(text_exprs[name])
            if name in text_exprs
            else F.expr("double(NULL)")
        )
        return [
            length.alias("length"),
            total(OCCURRENCE_COUNT_COL).alias("all_rows"),
            F.count("*").alias("distinct_rows"),
        ]

    profile_df = null_counts(source_df, build_aggregations)
    return create_local_df(
        source_df.sparkSession, profile_df.collect(), profile_df.schema
    )


def _known_input_stats(result: CleaningResult) -> quality.PrecomputedStats:
    """Derive input statistics from the profile, if available."""
    if result.profile is None:
        return quality.PrecomputedStats()
    profile_rows = result.profile.collect()
    row_count = profile_rows[0].all_rows
    distinct_count = profile_rows[0].distinct_rows
    totals = (
        row_count,
        sum(row.missing for row in profile_rows),
        row_count - distinct_count,
    )
    schema = "row_count bigint, missing_cells bigint, duplicate_rows bigint"
    return quality.PrecomputedStats(
        distinct_count, create_local_df(result.source.sparkSession, [totals], schema)
    )


def _known_output_stats(result: CleaningResult) -> quality.PrecomputedStats:
    """Derive output statistics from the change counts, adding imputed values to the pre-imputation spelling counts."""
    if result.changes is None:
        return quality.PrecomputedStats()
    row_counts = {
        change.step: change.affected
        for change in result.changes
        if change.column_name is None
    }
    mode_fills = [
        (change.column_name, change.fill_text, change.affected)
        for change in result.changes
        if change.step == "mode"
    ]
    imputed_counts_df = create_local_df(
        result.source.sparkSession,
        mode_fills,
        "column_name string, value string, row_count bigint",
    )
    return quality.PrecomputedStats(
        row_counts["load"] - row_counts["dedup_raw"] - row_counts["dedup_standardized"],
        spellings=result.values.unionByName(imputed_counts_df.filter("row_count > 0")),
        spelled=[name for name, _, _ in mode_fills],
    )


def standardize(
    df: DataFrame,
    settings: CleaningSettings,
    by: Sequence[str] = (),
    reported: bool = False,
) -> CleaningResult:
    """Run steps 1 to 4: standardise text and dates, and deduplicate rows that differ only in formatting."""
    if reported and by:
        raise ValueError(
            "Only a table that is cleaned as a whole has an audit log and a summary"
        )
    roles = settings.roles(df, by)
    source_df = stage(deduplicate_with_counts(nullify_missing_markers(df)))

    tracked_df = track_row_changes(
        source_df,
        {
            "load": F.col(OCCURRENCE_COUNT_COL),
            "dedup_raw": F.col(OCCURRENCE_COUNT_COL) - 1,
        },
    ).drop(OCCURRENCE_COUNT_COL)
    text_exprs = {name: column(name) for name in roles.texts}
    if settings.missing_as_category:
        text_exprs = {
            name: F.coalesce(expr, F.lit(MISSING_TEXT))
            for name, expr in text_exprs.items()
        }
        tracked_df = tracked_df.withColumns(text_exprs)
    use_title_case = settings.spelling == "title"
    profile_df = (
        _profile_table(source_df, text_exprs if use_title_case else {})
        if reported
        else None
    )
    normalize_spelling = (
        partial(standardize_text, lengths=profile_df)
        if use_title_case
        else SPELLING_STRATEGIES[settings.spelling]
    )
    tracked_df = normalize_spelling(tracked_df, roles.texts, by, track=True)
    tracked_df = parse_dates(
        tracked_df, roles.dates, settings.dates, settings.day_first, track=True
    )
    return CleaningResult(
        source_df,
        stage(deduplicate_tracked_rows(tracked_df, "dedup_standardized")),
        tuple(by),
        profile_df,
    )


def clean(
    df: DataFrame,
    settings: CleaningSettings,
    by: Sequence[str] = (),
    reported: bool = False,
) -> CleaningResult:
    """Run all seven cleaning steps.

    With ``by``, each group (e.g. an uploaded file) is cleaned independently, but all groups share
    the same Spark stages. The grouping columns must not be null.

    Set ``reported`` if you need both the audit log and the summary, so they reuse the counts computed here.
    """
    roles = settings.roles(df, by)
    standardized = standardize(df, settings, by, reported)
    rules = {
        name: rule for name, rule in settings.rules.items() if name in roles.numbers
    }
    tracked_df = null_invalid_numbers(standardized.tracked, rules, track=True)
    categorical_cols = roles.texts + roles.flags
    value_counts_df = (
        stage(value_counts(tracked_df, categorical_cols)) if reported else None
    )
    fill_values = (
        compute_fill_values(
            tracked_df, roles.numbers, categorical_cols, counts=value_counts_df
        )
        if reported
        else None
    )
    tracked_df = impute(
        tracked_df, roles.numbers, categorical_cols, by, fill_values, track=True
    )
    tracked_df = recompute_columns(tracked_df, settings.formulas, track=True)
    return replace(
        standardized,
        tracked=tracked_df,
        values=value_counts_df,
        changes=count_changes(tracked_df) if reported else None,
    )
