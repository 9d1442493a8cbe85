"""Detect duplicate keys, and deduplicate calls to their latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, xxhash64

from ringledger.functions.parsing import parse_timestamp
from ringledger.functions.times import to_micros
from ringledger.operators.skew import find_hot_keys, with_key_aggregates
from ringledger.operators.validation import ARRIVAL_ORDER


class DuplicateKeyError(ValueError):
    """Raised when a uniqueness constraint is violated. ``repeats`` lists every duplicate key."""

    def __init__(self, message: str, duplicates: DataFrame):
        super().__init__(message)
        self.repeats = duplicates


def find_duplicate_keys(df: DataFrame, key: str = "call_id") -> DataFrame:
    """Return each non-null key that appears more than once, with its count in ``occurrences``."""
    counts = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(col("occurrences") > 1)


def require_unique(df: DataFrame, key: str = "call_id") -> None:
    """Check that ``key`` is unique, since Parquet has no primary key constraints.

    Raises:
        DuplicateKeyError: a non-null key appears more than once.
    """
    duplicates = find_duplicate_keys(df, key)
    count, example = duplicates.agg(F.count("*"), F.min(key)).collect()[0]
    if count:
        raise DuplicateKeyError(
            f"{count} values of {key} are repeated, such as {example!r}", duplicates
        )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], id_col: str, original: str
) -> DataFrame:
    """Return rows that share ``keys`` with a row that has a lower id, with the lowest id in the ``original`` column."""
    with_min_id = with_key_aggregates(
        df, keys, {original: F.min(id_col)}, find_hot_keys(df, keys), spread_by=id_col
    )
    return with_min_id.filter(col(id_col) > col(original))


def keep_latest(
    records: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate raw records by call id, keeping the latest start time and adding a ``versions`` count.

    Start times are compared as timestamps, not strings, and ties are broken by earliest arrival. Records
    with a null id or an unparseable start time can't be compared and are dropped.
    """
    with_start = records.withColumn(
        "_start", to_micros(parse_timestamp(col("start_time")))
    )
    value_cols = [name for name in records.columns if name != "call_id"]
    return (
        with_start.filter(col("call_id").isNotNull() & col("_start").isNotNull())
        .groupBy(xxhash64("call_id"), "call_id")
        .agg(
            min_by(struct(*value_cols), struct(-col("_start"), *order_by)).alias(
                "_latest"
            ),
            F.count("*").alias("versions"),
        )
        .select("call_id", "_latest.*", "versions")
        .select(*records.columns, "versions")
    )
