"""Skew-aware windows and joins.

Call logs always have hot keys: the dialler's default call id, the withheld number, the busiest
agent. Aggregations handle them with a map-side combine, but a window or join sends all rows of a key
to one task. These operators detect hot keys first and redistribute only those. Which keys count as
hot affects the query plan, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    is_valid_utf8,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ringledger.functions.reuse import evaluate_once

# A key is hot if it has at least this many rows and at least 1/MAX_HOT_KEYS of all rows.
HOT_KEY_ROWS_SETTING = "spark.ringledger.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000

# Approximate limit on the total number of range buckets for hot keys whose rows must stay ordered.
MAX_RANGE_BUCKETS = 20_000

_MAX_LITERAL_KEY_LENGTH = 256
_SAMPLES_PER_HOT_KEY = 100
_SAMPLES_PER_BUCKET = 16
_BUCKETS_PER_PARTITION = 8
_TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def window_by(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by the keys, with their hash first to speed up sorting.

    Spark sorts on eight-byte prefixes, which are identical for ids like ``CALL_20000000541`` but differ for hashes.
    """
    return Window.partitionBy(xxhash64(*keys), *keys) if keys else Window.partitionBy()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_few_files(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer input files than cores, to parallelize expensive per-row work.

    Parquet is split by row group, and one row group can hold thousands of whole documents.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if len(df.inputFiles()) >= parallelism else df.repartition(parallelism, key)
    )


def _literal_key(keys_df: DataFrame) -> Column:
    """Return the key if it is a single bigint or a short, valid UTF-8 string, otherwise null."""
    (name, data_type), *other_cols = keys_df.dtypes
    if other_cols or data_type not in ("bigint", "string"):
        return lit(None).cast("string")
    key_str = col(name).cast("string")
    return when(
        is_valid_utf8(key_str) & (octet_length(key_str) <= _MAX_LITERAL_KEY_LENGTH),
        col(name),
    )


def _estimate_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[Column | None, float]:
    """Return the :func:`find_hot_keys` condition and its estimated row count. At most ``MAX_HOT_KEYS`` keys qualify."""
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    keys_df = df.select(*keys)
    sample_counts = (
        keys_df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys), _literal_key(keys_df))
        .count()
    )
    threshold = sample_counts.select(
        greatest(lit(min_rows * fraction), F.sum("count") / MAX_HOT_KEYS)
    ).scalar()
    hot_keys = sample_counts.filter(col("count") >= threshold).collect()
    if not hot_keys:
        return None, 0
    (hashes, values, counts), key = zip(*hot_keys), col(keys[0])
    is_hot = (
        xxhash64(*keys).isin(*hashes)
        if None in values
        else key.isNotNull() & key.isin(*values)
    )
    return is_hot, sum(counts) / fraction


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable condition matching rows with hot keys, or None if no key is hot.

    Runs one job over the key columns. Counts are estimated from a small sample, which keeps the shuffle small.
    Simple keys are matched by value to allow predicate pushdown; all others are matched by hash.
    """
    return _estimate_hot_keys(df, keys)[0]


@dataclass(frozen=True, eq=False)
class RangeBuckets:
    """A condition matching the bucketed rows, and their bucket number (null for all other rows)."""

    where: Column
    number: Column


def bucket_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> RangeBuckets | None:
    """Split hot-key rows into range buckets numbered by ``order``. Return None if no key is hot.

    As in range partitioning, the bounds are sampled from the data, so buckets are roughly equal in size
    regardless of the distribution.
    """
    is_hot, hot_row_count = _estimate_hot_keys(df, keys)
    if is_hot is None:
        return None
    sort_key = struct(xxhash64(*keys).alias("_key_hash"), *order)

    num_buckets = min(
        MAX_RANGE_BUCKETS, _BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    )
    fraction = min(1.0, _SAMPLES_PER_BUCKET * num_buckets / hot_row_count)
    quantiles = F.filter(
        sort_array(collect_list(sort_key)), lambda _, i: i % _SAMPLES_PER_BUCKET == 0
    )
    bounds_df = (
        df.select(*keys, *order)
        .filter(is_hot)
        .sample(fraction, seed=0)
        .agg(quantiles.alias("bounds"))
    )
    # Inline the bounds as a literal so that bucketing is deterministic across stages and retries.
    num_bounds, bounds_json = bounds_df.select(
        size("bounds"), to_json("bounds", _TIMESTAMP_FORMAT_OPTIONS)
    ).collect()[0]
    bounds_type = bounds_df.schema["bounds"].dataType.toNullable()
    bounds = from_json(lit(bounds_json), bounds_type, _TIMESTAMP_FORMAT_OPTIONS)
    bucket = evaluate_once(
        sort_key.cast(bounds_type.elementType),
        lambda x: search_sorted(bounds, num_bounds, x),
    )
    return RangeBuckets(is_hot, when(is_hot, bucket))


def search_sorted(bounds: Column, num_bounds: int, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array of length ``num_bounds``, using binary search."""

    def advance(offset: Column, step: Column) -> Column:
        return when(get(bounds, offset + step - 1) <= value, offset + step).otherwise(
            offset
        )

    return aggregate(
        lit([2**bit for bit in range(num_bounds.bit_length(), -1, -1)]), lit(0), advance
    )


def with_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    is_hot: Column | None,
    spread_by: Column | str,
) -> DataFrame:
    """Add per-key aggregates to every row.

    Regular keys use a window. Hot keys are salted by ``spread_by``, which should vary within
    a key, and get their aggregates from a broadcast join with one row per hot key.
    """
    if is_hot is None:
        return df.withColumns(
            {name: agg.over(window_by(*keys)) for name, agg in aggs.items()}
        )

    join_key = struct(*keys)
    hot_key_aggs = (
        df.filter(is_hot)
        .groupBy(join_key.alias("_hot_key"))
        .agg(
            struct(*(agg.alias(name) for name, agg in aggs.items())).alias(
                "_hot_totals"
            )
        )
    )
    window = window_by(*keys, "_salt")
    return (
        df.withColumn("_salt", when(is_hot, xxhash64(spread_by)))
        .withColumns({name: agg.over(window) for name, agg in aggs.items()})
        .join(broadcast(hot_key_aggs), join_key == col("_hot_key"), "left")
        .withColumns(
            {
                name: when(is_hot, col("_hot_totals")[name]).otherwise(col(name))
                for name in aggs
            }
        )
        .drop("_salt", "_hot_key", "_hot_totals")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    spread_by: Column | str,
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting each hot key across all shuffle partitions."""
    if is_hot is None:
        return df.join(lookup_df, list(keys), "left")
    num_salts = when(is_hot, get_shuffle_partitions(df)).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")
