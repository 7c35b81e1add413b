"""Deterministic pseudo-random values derived by hashing a row's columns.

Unlike ``rand()``, they depend on neither partitioning nor row order, so task retries and reruns
produce the same results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform(*keys: Column | str, seed: int | str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1), determined by the keys and the seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def row_hash(*cols: Column | str) -> Column:
    """Return a null-safe 64-bit hash. Plain ``xxhash64`` skips nulls, so (x, null) and (null, x) would collide."""
    return F.xxhash64(*[F.xxhash64(col) for col in cols])


def percent_bucket(key: Column | str) -> Column:
    """Assign a bucket from 0 to 99 using the key's MD5 hash, so that other tools can reproduce it."""
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 100).cast(
        "int"
    )
