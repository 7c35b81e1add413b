"""Aggregates and ratios with the null handling and tie-breaking rules shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def percent(numerator: Column, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def arg_max(value_col: str, score_col: str) -> Column:
    """Return the group's non-null ``value_col`` with the highest ``score_col``, breaking ties by smallest value."""
    candidate = F.struct(F.negative(score_col), value_col)
    return F.min(F.when(F.isnotnull(value_col), candidate))[value_col]


def has_multiple_values(col: Column | str) -> Column:
    """Check whether the group has multiple distinct values. Avoids variance, which rounding error can make non-zero."""
    return F.min(col) < F.max(col)


def error_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``mape``. MAPE skips rows whose actual value is 0, where it is undefined."""
    abs_error = F.abs(actual - predicted)
    return [
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        F.avg(percent(abs_error, F.abs(actual))).alias("mape"),
    ]


def r_squared(actual: Column, predicted: Column) -> Column:
    """Return the group's coefficient of determination, or null if ``actual`` is constant."""
    residual = actual - predicted
    return F.when(
        has_multiple_values(actual),
        1 - F.try_divide(F.avg(residual * residual), F.var_pop(actual)),
    )
