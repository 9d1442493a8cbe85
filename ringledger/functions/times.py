"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert through the session time zone, which
shifts timestamps that fall into one of its daylight-saving gaps. These expressions avoid those functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    hour,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    unix_micros,
    weekday,
    when,
)

from ringledger.schema import LOCAL_OFFSET, LOCAL_ZONE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# India's UTC offset last changed in 1945. Adding a fixed offset is far cheaper than a per-row time zone lookup.
_LOCAL_OFFSET = f"INTERVAL '{LOCAL_OFFSET}' HOUR TO MINUTE"
_LOCAL_OFFSET_SINCE = "TIMESTAMP_NTZ '1946-01-01 00:00:00'"


def shift_zone(ts: Column, source_zone: str, target_zone: str) -> Column:
    """Convert a wall-clock timestamp from ``source_zone`` to ``target_zone``."""
    return convert_timezone(lit(source_zone), lit(target_zone), ts)


def utc_to_local(ts: Column) -> Column:
    """Convert a wall-clock timestamp from UTC to Indian local time."""
    has_fixed_offset = ts >= expr(_LOCAL_OFFSET_SINCE)
    return when(has_fixed_offset, ts + expr(_LOCAL_OFFSET)).otherwise(
        shift_zone(ts, "UTC", LOCAL_ZONE)
    )


def local_to_utc(ts: Column) -> Column:
    """Convert a wall-clock timestamp from Indian local time to UTC."""
    has_fixed_offset = ts >= expr(_LOCAL_OFFSET_SINCE)
    return when(has_fixed_offset, ts - expr(_LOCAL_OFFSET)).otherwise(
        shift_zone(ts, LOCAL_ZONE, "UTC")
    )


def to_micros(ts: Column) -> Column:
    """Convert a wall-clock timestamp to microseconds since 1970-01-01, without time zone conversion."""
    return ((ts - expr(_EPOCH)).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 to a wall-clock timestamp. Inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def utc_clock(instant: Column) -> Column:
    """Convert an instant (``timestamp``) to a ``timestamp_ntz`` in UTC."""
    return from_micros(unix_micros(instant))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def is_weekend(date: Column) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(date) >= 5


def calendar_fields(local_start: Column) -> dict[str, Column]:
    """Derive the reporting hour, date and weekend flag from a call's local start time."""
    return {
        "call_hour": hour(local_start),
        "call_date": local_start.cast("date"),
        "is_weekend": is_weekend(local_start),
    }


def format_time(ts: Column, separator: str = "T") -> Column:
    """Format a timestamp as a zero-padded string with second precision, e.g. ``2025-03-04T09:05:00``."""
    return replace(substring_index(ts.cast("string"), ".", 1), lit(" "), lit(separator))
