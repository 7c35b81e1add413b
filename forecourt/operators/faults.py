"""Inject common data entry errors into booked sales to test cleaning settings at realistic volumes."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.hashing import row_hash, uniform

_PADDING = "  "
_MISSPELLINGS = {
    "upper": F.upper,
    "lower": F.lower,
    "padded": lambda name: F.concat(F.lit(_PADDING), name, F.lit(_PADDING)),
}


@dataclass(frozen=True)
class FaultRates:
    """The fraction of rows affected by each fault. The defaults simulate an export of manually entered data.

    Attributes:
        blanks: Null rate per column.
        repeats: Rate of duplicate rows.
        shouted_repeats: Rate of duplicate rows with an uppercase fuel type.
        misspellings: Rates of ``upper``, ``lower`` and ``padded`` values per column.
        date_layouts: Rate of each date format other than yyyy-MM-dd.
        impossible: An (invalid value, rate) pair per column.
    """

    blanks: Mapping[str, float] = field(
        default_factory=lambda: {
            "unit_price": 0.05,
            "discount_pct": 0.06,
            "fuel_type": 0.04,
            "region": 0.03,
        }
    )
    repeats: float = 0.06
    shouted_repeats: float = 0.04
    misspellings: Mapping[str, Mapping[str, float]] = field(
        default_factory=lambda: {
            "fuel_type": {"upper": 0.12, "lower": 0.12, "padded": 0.10},
            "region": {"upper": 0.10, "lower": 0.10, "padded": 0.10},
            "dealer": {"padded": 0.15},
        }
    )
    date_layouts: Mapping[str, float] = field(
        default_factory=lambda: {"dd-MM-yyyy": 0.2, "dd/MM/yyyy": 0.2}
    )
    impossible: Mapping[str, tuple[int, float]] = field(
        default_factory=lambda: {"discount_pct": (-5, 0.03), "units_sold": (0, 0.02)}
    )


def _choose_random_outcome(
    fault_name: str, outcomes: list[tuple[float, Column]], otherwise: Column
) -> Column:
    """Sample an outcome per row at the given rates. Draws are independent for each ``fault_name``."""
    random_value = uniform("_row", seed=fault_name)
    cumulative_rate = sum(rate for rate, _ in outcomes)
    for rate, outcome in reversed(outcomes):
        otherwise = F.when(random_value < cumulative_rate, outcome).otherwise(otherwise)
        cumulative_rate -= rate
    return otherwise


def _inject_duplicates(df: DataFrame, fault_name: str, rate: float) -> DataFrame:
    """Duplicate a fraction of rows. Duplicates have ``_is_repeat`` set and sample later faults independently."""
    duplicate_flags = _choose_random_outcome(
        fault_name, [(rate, F.lit([False, True]))], F.lit([False])
    )
    return df.withColumn("_is_repeat", F.explode(duplicate_flags)).withColumn(
        "_row", F.xxhash64("_row", "_is_repeat")
    )


def inject_faults(
    sales_df: DataFrame, rates: FaultRates | None = None, seed: int = 42
) -> DataFrame:
    """Inject faults into the distinct sales and return them in random order with raw export column types.

    All sampling is based on a hash of the row and the seed, so the output is deterministic for a given seed.
    """
    rates = rates or FaultRates()
    df = sales_df.distinct().withColumn(
        "_row", row_hash(F.lit(seed), *sales_df.columns)
    )
    df = df.withColumns(
        {
            name: _choose_random_outcome(
                f"blank {name}", [(rate, F.lit(None))], F.col(name)
            )
            for name, rate in rates.blanks.items()
        }
    )
    df = _inject_duplicates(
        _inject_duplicates(df, "repeat", rates.repeats),
        "shouted repeat",
        rates.shouted_repeats,
    )
    df = df.withColumn(
        "fuel_type", F.expr("if(_is_repeat, upper(fuel_type), fuel_type)")
    )

    date_outcomes = [
        (rate, F.date_format("sale_date", date_format))
        for date_format, rate in rates.date_layouts.items()
    ]
    fault_exprs = {
        "sale_date": _choose_random_outcome(
            "layout", date_outcomes, F.date_format("sale_date", "yyyy-MM-dd")
        )
    }
    for name, spelling_rates in rates.misspellings.items():
        spelling_outcomes = [
            (rate, _MISSPELLINGS[kind](name)) for kind, rate in spelling_rates.items()
        ]
        fault_exprs[name] = _choose_random_outcome(
            f"spelling {name}", spelling_outcomes, F.col(name)
        )
    for name, (invalid_value, rate) in rates.impossible.items():
        fault_exprs[name] = _choose_random_outcome(
            f"impossible {name}", [(rate, F.lit(invalid_value))], F.col(name)
        )
    cast_exprs = {
        name: F.col(name).cast("double") for name in ("unit_price", "discount_pct")
    }
    # distinct() has already hash-partitioned the rows, so sorting within partitions is enough to randomise the order.
    return (
        df.withColumns(fault_exprs)
        .withColumns(cast_exprs)
        .sortWithinPartitions("_row")
        .select(*sales_df.columns)
    )
