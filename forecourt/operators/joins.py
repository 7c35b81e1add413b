"""Many-to-one joins that broadcast small lookups and fall back to a salted join to handle key skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.names import quoted
from forecourt.runtime import checkpoint

BROADCAST_BYTES = 64 * 1024**2

# Each salt of a hot key targets ROWS_PER_SALT rows, or 1 / MAX_SALTED_KEYS of all rows if that is larger. Fewer
# than MAX_SALTED_KEYS keys can exceed this threshold, so the hot key list stays small without being truncated.
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 100_000

_CELL_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key, and whether its estimated size allows a broadcast."""

    table: DataFrame
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by checkpointing ``df`` and estimating its size."""
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup and estimate its size without checkpointing. ``df`` should be cheap to re-read."""
        row_bytes = F.octet_length(F.struct("*").cast("string")) + _CELL_BYTES * len(
            df.columns
        )
        total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
        return cls(df, total_bytes <= BROADCAST_BYTES)

    def part(self, condition: Column, *columns: str) -> "Lookup":
        """Filter the lookup and select SQL expressions. The subset may be broadcastable even if the original is not."""
        subset_df = self.table.filter(condition).selectExpr(*columns)
        return (
            Lookup(subset_df, True)
            if self.fits_broadcast
            else Lookup.of_stored(subset_df)
        )

    def attach(
        self, facts: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Add the lookup's columns to ``facts`` with a ``left`` or ``inner`` join. Null join keys never match."""
        if self.fits_broadcast:
            joined_df = facts.join(F.broadcast(self.table), list(keys), how)
        else:
            joined_df = _salted_join(facts, self.table, list(keys), how)
        lookup_columns = [name for name in self.table.columns if name not in keys]
        return joined_df.select(*map(quoted, facts.columns + lookup_columns))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its row count.

    Lookup rows are replicated only for hot keys; all other keys join as usual. The salt is derived
    from the partition ID, so it also distributes identical rows and is deterministic on task retry.
    """
    # Wrapping the keys in a struct makes the comparison null-safe, so skewed null keys are salted too.
    key_struct = F.struct(*keys).alias("_group")
    rows_per_salt = max(ROWS_PER_SALT, facts.count() / MAX_SALTED_KEYS)
    salt_counts = facts.groupBy(key_struct).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(checkpoint(salt_counts.filter("_salts > 1")))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.select("*", key_struct)
            .join(hot_keys, "_group", "left")
            .withColumn("_salt", salt)
            .drop("_group", "_salts")
        )

    salted_facts = add_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id()), num_salts)
    )
    salted_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
