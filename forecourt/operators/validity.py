"""Validate numeric columns against rules and recompute derived columns from formulas."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.functions.names import column
from forecourt.operators.edits import ColumnEdit, apply_edits
from forecourt.operators.missing import nullify_missing_markers
from forecourt.operators.reshape import aggregate_per_column
from forecourt.runtime import collect_bounded, create_local_df

# Maps each rule name to a predicate that is true when a value violates the rule.
RULES: dict[str, Callable[[Column], Column]] = {
    "positive": lambda value: value <= 0,
    "non_negative": lambda value: value < 0,
}

# Maximum accepted difference between a stored amount and its formula, to allow for rounding.
FORMULA_TOLERANCE = 1

_MAX_RULES = 100_000


def _numeric_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }


def get_table_rules(rules_df: DataFrame, table_name: str) -> dict[str, str]:
    """Return the ``column_name`` to ``rule_name`` mapping that ``rules_df`` defines for ``table_name``."""
    table_rules = rules_df.filter(F.col("table_name") == table_name).select(
        "column_name", "rule_name"
    )
    return dict(sorted(collect_bounded(table_rules, _MAX_RULES, "validity rules")))


def null_invalid_numbers(
    df: DataFrame, rules: Mapping[str, str], track: bool = False
) -> DataFrame:
    """Replace values that violate their column's rule with null, so they can be imputed later.

    Unknown rules and rules for missing or non-numeric columns are skipped, so one rule set can
    be reused across exports with different schemas.
    """
    numeric_columns = _numeric_columns(df)
    edits = {}
    for name, rule in rules.items():
        if name in numeric_columns and rule in RULES:
            is_invalid = RULES[rule](column(name))
            edits[name] = ColumnEdit(F.when(~is_invalid, column(name)), is_invalid)
    return apply_edits(df, "invalid", edits, track)


def _count_table_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    agg_exprs = {}
    for name, rule in rules.items():
        invalid_value = F.when(RULES[rule](column(name)), column(name))
        agg_exprs[name] = [
            F.lit(rule).alias("rule_name"),
            F.count(column(name)).alias("checked_values"),
            F.count(invalid_value).alias("violations"),
            F.min(invalid_value).cast("double").alias("worst_value"),
        ]
    return aggregate_per_column(nullify_missing_markers(df, list(rules)), agg_exprs)


def violation_counts(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per rule in one scan per table. For skipped rules, ``status`` gives the reason."""
    skipped_rules, rules_by_table = [], {}
    rules = rules_df.select("table_name", "column_name", "rule_name")
    for table_name, name, rule in collect_bounded(rules, _MAX_RULES, "validity rules"):
        if table_name not in tables:
            skipped_rules.append((table_name, name, rule, "no_table"))
        elif name not in _numeric_columns(tables[table_name]):
            skipped_rules.append((table_name, name, rule, "no_column"))
        elif rule not in RULES:
            skipped_rules.append((table_name, name, rule, "unknown_rule"))
        else:
            rules_by_table.setdefault(table_name, {})[name] = rule
    schema = "table_name string, column_name string, rule_name string, status string"
    skipped_df = create_local_df(
        rules_df.sparkSession, skipped_rules, schema
    ).selectExpr(
        "*",
        "bigint(NULL) AS checked_values",
        "bigint(NULL) AS violations",
        "double(NULL) AS worst_value",
    )
    checked_dfs = [
        _count_table_violations(tables[name], rules).withColumns(
            {"table_name": F.lit(name), "status": F.lit("checked")}
        )
        for name, rules in rules_by_table.items()
    ]
    return reduce(lambda left, right: left.unionByName(right), checked_dfs, skipped_df)


def recompute_columns(
    df: DataFrame, formulas: Mapping[str, Column | str], track: bool = False
) -> DataFrame:
    """Recompute each column from its formula (a Column or SQL expression), rounded half-even to a whole number.

    Formulas are applied in order, so later ones use the results of earlier ones. Formulas for missing columns
    are skipped. Change tracking flags only stored values that differed by more than ``FORMULA_TOLERANCE``.
    """
    for name, formula in formulas.items():
        if name in df.columns:
            computed_value = (
                F.expr(formula) if isinstance(formula, str) else formula
            ).cast("double")
            edit = ColumnEdit(
                F.rint(computed_value),
                F.abs(column(name) - computed_value) > FORMULA_TOLERANCE,
            )
            df = apply_edits(df, "recompute", {name: edit}, track)
    return df
