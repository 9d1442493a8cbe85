"""Fix formatting errors in rejected records where the intended value is unambiguous."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    lit,
    regexp_replace,
    translate,
    try_element_at,
)

from ringledger.schema import LANGUAGES, OUTCOMES

# Space, tab, line feed and no-break space.
_WHITESPACE_CHARS = " \t\n\u00a0"


def _trim_whitespace(field: str) -> Column:
    return btrim(field, lit(_WHITESPACE_CHARS))


def _normalize_timestamp(field: str) -> Column:
    return regexp_replace(translate(_trim_whitespace(field), " ", "T"), r"Z\z", "")


def _normalize_category(field: str, allowed_values: Sequence[str]) -> Column:
    """Trim a value and map it to its canonical form if it matches an allowed value, ignoring case.

    Only ASCII letters are lowercased, because ``lower`` would also turn the Kelvin sign into a k.
    """
    lowercased = translate(
        _trim_whitespace(field), string.ascii_uppercase, string.ascii_lowercase
    )
    canonical_map = create_map(
        *(lit(text) for value in allowed_values for text in (value.lower(), value))
    )
    return coalesce(try_element_at(canonical_map, lowercased), _trim_whitespace(field))


def normalize_formatting(records: DataFrame) -> DataFrame:
    """Trim whitespace, fix outcome and language casing, and format timestamps with a T separator and no trailing Z."""
    return records.withColumns(
        {
            "start_time": _normalize_timestamp("start_time"),
            "end_time": _normalize_timestamp("end_time"),
            "call_outcome": _normalize_category("call_outcome", OUTCOMES),
            "language": _normalize_category("language", LANGUAGES),
        }
    )
