"""Column expressions shared by all text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
)

from ringledger.functions.draws import random_long


def to_valid_text(column: Column | str = "text") -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become replacement characters."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def estimate_token_count(text: Column) -> Column:
    """Estimate the token count without a vocabulary by counting alphanumeric runs and punctuation or symbol runs."""
    return regexp_count(text, lit(r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]++")).cast(
        "long"
    )


def random_uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(random_long(seed, salt, *key), 11) / float(2**53)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
