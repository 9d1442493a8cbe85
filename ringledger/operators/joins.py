"""Size-aware joins that measure a table before broadcasting it, with a fallback if it is too large.

Spark estimates table sizes from file sizes, and only gets runtime statistics after shuffling both sides.
Measuring the narrow side first avoids shuffling the wide side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from ringledger.operators.skew import find_hot_keys, salted_join

BROADCAST_BYTES_SETTING = "spark.ringledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_VARIABLE_WIDTH_TYPES = ("string", "binary", "struct", "array", "map")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a DataFrame to check whether it fits the broadcast threshold. Nested values are sized as strings."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    string_cols = [
        col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_WIDTH_TYPES)
    ]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * (len(df.columns) + 1)
    return (df.select(F.sum(row_bytes)).collect()[0][0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the threshold."""
    return broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per key. Broadcast it if it fits, otherwise salt the hot keys."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys), spread_by)


def prefilter_by_keys(
    batch_keys: DataFrame, *history_dfs: DataFrame
) -> list[DataFrame]:
    """Filter large tables to a batch's keys with a broadcast semi-join, to reduce a later shuffle.

    If the keys are too large to broadcast, the tables are returned unchanged, since filtering would
    require the shuffle it is meant to avoid.
    """
    if not fits_broadcast(batch_keys):
        return list(history_dfs)
    return [
        df.join(broadcast(batch_keys), batch_keys.columns, "left_semi")
        for df in history_dfs
    ]
