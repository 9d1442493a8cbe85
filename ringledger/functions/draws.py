"""Deterministic pseudorandom column expressions.

Each value is a hash of a seed, a salt and the row's key. Unlike ``rand``, it doesn't depend on
row order or partitioning, so a retried task produces the same values. Values generated with
different salts are independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftright, xxhash64


def random_long(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def random_between(
    low: int, high: int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return pmod(random_long(seed, salt, *key_cols), lit(high - low + 1)) + low


def range_bucket(random_value: Column, num_buckets: int) -> Column:
    """Map a :func:`random_long` value to an equal-width bucket, numbered from 0 in ascending order."""
    return shiftright((shiftright(random_value, 32) + 2**31) * num_buckets, 32)


def random_choice(
    values: Sequence, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Select one of the values with equal probability."""
    return get(
        lit(list(values)),
        random_between(0, len(values) - 1, seed, salt, *key_cols).cast("int"),
    )
