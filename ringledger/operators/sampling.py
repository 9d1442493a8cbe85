"""Seeded sampling and permutations that are independent of input order and partitioning.

Every operator here takes ``key``, the columns that uniquely identify a row.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct

from ringledger.functions.draws import random_long, random_between
from ringledger.operators.ordering import SUM, Running, top_n_per_key
from ringledger.operators.skew import get_shuffle_partitions
from ringledger.session import run_concurrently

_HASH_BITS = 64
_BITS_PER_PASS = 8
_MAX_CANDIDATES = 4096
_BUCKETS_PER_PARTITION = 16


def _radix_select_condition(
    rows: DataFrame, lot: Column, key: Sequence[str], share: Fraction
) -> Column:
    """Return a condition matching the ``floor(share * row count)`` rows with the smallest ``lot`` values.

    Uses radix selection. Each pass counts the remaining rows by the next bits of the random value ``lot``
    and keeps the prefix that contains the cutoff, so only counts are shuffled, never the rows.
    """
    candidates = rows
    shift = _HASH_BITS
    target_rank = None
    while shift > 0:
        shift -= _BITS_PER_PASS
        prefix = shiftright(lot, shift)
        counts = sorted(candidates.groupBy(prefix).count().collect())
        if target_rank is None:
            target_rank = int(sum(count for _, count in counts) * share)
        if target_rank == 0:
            return lit(False)
        for cutoff_prefix, count in counts:
            if target_rank <= count:
                break
            target_rank -= count
        candidates = rows.filter(prefix == cutoff_prefix)
        if count <= _MAX_CANDIDATES:
            break
    cutoff_row = (
        candidates.select(lot.alias("_lot"), *key)
        .orderBy("_lot", *key)
        .take(target_rank)[-1]
    )
    upper_bound = struct(
        *(lit(value).alias(name) for name, value in cutoff_row.asDict().items())
    )
    return struct(lot.alias("_lot"), *key) <= upper_bound


def exact_sample_conditions(
    rows: DataFrame, key: Sequence[str], shares: Mapping[str, Fraction], seed: int
) -> dict[str, Column]:
    """Return a condition per purpose in ``shares`` that samples exactly that fraction of rows, rounded down.

    Sampling is uniform, and samples for different purposes are independent.
    """
    if not all(0 <= share <= 1 for share in shares.values()):
        raise ValueError(f"Shares must lie between 0 and 1: {shares}")
    tasks = [
        partial(
            _radix_select_condition, rows, random_long(seed, purpose, *key), key, share
        )
        for purpose, share in shares.items()
    ]
    return dict(zip(shares, run_concurrently(rows.sparkSession, *tasks)))


def bernoulli_sample_condition(
    key: Sequence[str], purpose: str, probability: Fraction, seed: int
) -> Column:
    """Return a condition that samples each row with the given probability. It needs no scan, so it suits streaming."""
    return (
        random_between(1, probability.denominator, seed, purpose, *key)
        <= probability.numerator
    )


def with_random_position(
    rows: DataFrame, key: Sequence[str], seed: int, position: str = "new_position"
) -> DataFrame:
    """Add a contiguous, zero-based row index in random order."""
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    preceding_count = Running(
        position, SUM, lit(1), random_long(seed, "shuffle", *key), ties=key
    )
    return preceding_count.over_ranges(rows, [], 2**_HASH_BITS // num_buckets).fillna(
        {position: 0}
    )


def sample_per_group(
    rows: DataFrame, group_cols: Sequence[str], key: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group (all rows of smaller groups), adding ``sample_no`` and ``group_size``."""
    sampled = top_n_per_key(
        rows, group_cols, [random_long(seed, "sample", *key), *key], size, "sample_no"
    )
    return sampled.join(
        rows.groupBy(*group_cols).agg(F.count("*").alias("group_size")),
        list(group_cols),
    )
