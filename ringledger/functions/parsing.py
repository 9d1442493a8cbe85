"""Strict parsers for a record's string fields. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

# Matches e.g. 2025-05-07T09:08:05. Only the year must be zero-padded; no time zone or fractional seconds.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
)

# JSON number grammar (RFC 8259).
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

TRUE_TEXTS = ("true", "1")
FALSE_TEXTS = ("false", "0")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def parse_timestamp(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``. The regex validates the format and the cast validates the date and time."""
    timestamp = replace(text, lit("t"), lit("T")).try_cast("timestamp_ntz")
    return when(matches(text, TIMESTAMP_PATTERN), timestamp)


def parse_amount(text: Column) -> Column:
    """Parse a finite JSON number as a double."""
    value = text.try_cast("double")
    return when(matches(text, NUMBER_PATTERN) & is_finite(value), value)


def parse_flag(text: Column) -> Column:
    """Parse ``true``, ``false``, ``1`` or ``0`` as a boolean."""
    return when(text.isin(*TRUE_TEXTS), True).when(text.isin(*FALSE_TEXTS), False)
