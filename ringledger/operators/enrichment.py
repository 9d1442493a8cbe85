"""Enrich well-formed records into stored calls, and convert stored calls to export formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, isnan, isnull, lit, when

from ringledger.functions.measures import observed_amount
from ringledger.functions.parsing import parse_amount, parse_flag, parse_timestamp
from ringledger.functions.reuse import cache_per_context
from ringledger.functions.times import (
    calendar_fields,
    format_time,
    local_to_utc,
    seconds_between,
    shift_zone,
    utc_to_local,
)
from ringledger.operators.ordering import first_per_key
from ringledger.operators.validation import ARRIVAL_ORDER
from ringledger.schema import CALL_COLUMNS, LOCAL_OFFSET, RECORD_FIELDS

# Inclusive duration bounds for a medium call. Calls below the range are short, and those above it are long.
MEDIUM_CALL_SECONDS = (60, 300)
DURATION_BUCKETS = ("short", "medium", "long")

_PARSERS = {
    "start_time": parse_timestamp,
    "end_time": parse_timestamp,
    "amount_promised": parse_amount,
    "retry_flag": parse_flag,
}


@cache_per_context
def _parse_fields(*fields: str) -> dict[str, Column]:
    return {field: _PARSERS[field](col(field)) for field in fields}


def cast_record_types(records: DataFrame) -> DataFrame:
    """Parse the timestamps, amount and retry flag of raw records. An invalid value nulls only that field."""
    return records.withColumns(_parse_fields(*_PARSERS))


def with_typed_values(records: DataFrame) -> DataFrame:
    """Parse fields like :func:`cast_record_types`, but leave timestamps as strings, as they are in JSON."""
    return records.withColumns(_parse_fields("amount_promised", "retry_flag"))


@cache_per_context
def _local_time_columns() -> dict[str, Column]:
    start = utc_to_local(col("start_time"))
    end = utc_to_local(col("end_time"))
    return {"start_time_ist": start, "end_time_ist": end, **calendar_fields(start)}


def with_local_times(typed: DataFrame) -> DataFrame:
    """Add start and end times in IST, plus the hour, date and weekend flag of the local start time."""
    return typed.withColumns(_local_time_columns())


def duration_bucket(
    seconds: Column, medium_range: tuple[int, int] = MEDIUM_CALL_SECONDS
) -> Column:
    """Bucket a duration as ``short``, ``medium`` or ``long``. Negative durations are short."""
    lower, upper = medium_range
    return (
        when(seconds < lower, "short")
        .when(seconds <= upper, "medium")
        .when(seconds > upper, "long")
    )


def with_duration(typed: DataFrame) -> DataFrame:
    """Add the call duration in seconds and its bucket."""
    seconds = seconds_between(col("start_time"), col("end_time"))
    return typed.withColumns(
        {"call_duration_seconds": seconds, "duration_bucket": duration_bucket(seconds)}
    )


def with_imputed_amount(typed: DataFrame) -> DataFrame:
    """Fill missing amounts with 0 and flag them, so that they can be excluded from averages."""
    amount = col("amount_promised")
    is_missing = isnull(amount) | isnan(amount)
    filled = when(is_missing, 0.0).otherwise(amount)
    return typed.withColumns(
        {"is_amount_imputed": is_missing, "amount_promised": filled}
    )


def enrich(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert well-formed records to the stored call schema, followed by the passthrough columns in ``keep``."""
    enriched = (
        cast_record_types(records)
        .transform(with_local_times)
        .transform(with_duration)
        .transform(with_imputed_amount)
    )
    return enriched.select(*CALL_COLUMNS, *keep)


def enrich_latest(
    records: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    *,
    for_join: bool = False
) -> DataFrame:
    """Enrich records and keep the latest per call id by start time. ``order_by`` columns break ties and are kept."""
    latest_first = [desc("start_time_ist"), *order_by]
    return first_per_key(
        enrich(records, keep=order_by), ["call_id"], latest_first, for_join=for_join
    )


def convert_to_timezone(calls: DataFrame, zone: str) -> DataFrame:
    """Convert the timestamps and calendar fields of stored calls to another time zone.

    Durations are computed in UTC, so a DST transition during a call doesn't affect them.
    """
    start = local_to_utc(col("start_time_ist"))
    end = local_to_utc(col("end_time_ist"))
    converted = calls.select(
        "call_id",
        shift_zone(start, "UTC", zone).alias("start_time_local"),
        shift_zone(end, "UTC", zone).alias("end_time_local"),
        seconds_between(start, end).alias("call_duration_seconds"),
    )
    fields = calendar_fields(col("start_time_local"))
    return converted.withColumns(fields).select(
        "call_id",
        "start_time_local",
        "end_time_local",
        *fields,
        "call_duration_seconds"
    )


def to_records(calls: DataFrame) -> DataFrame:
    """Invert :func:`enrich`, returning the ten record fields with UTC timestamp strings and imputed amounts as null."""
    return calls.withColumns(
        {
            "start_time": format_time(local_to_utc(col("start_time_ist"))),
            "end_time": format_time(local_to_utc(col("end_time_ist"))),
            "amount_promised": observed_amount(),
        }
    ).select(*RECORD_FIELDS)


def format_temporal_columns(calls: DataFrame) -> DataFrame:
    """Format local timestamps like ``2025-03-04 09:05:00+05:30`` and dates like ``2025-03-04``."""
    formatters = {
        "timestamp_ntz": lambda timestamp: concat(
            format_time(timestamp, " "), lit(LOCAL_OFFSET)
        ),
        "date": lambda date: date.cast("string"),
    }
    return calls.withColumns(
        {
            name: formatters[dtype](col(name))
            for name, dtype in calls.dtypes
            if dtype in formatters
        }
    )


def cast_flags_to_int(calls: DataFrame) -> DataFrame:
    """Cast boolean columns to 1 and 0."""
    return calls.withColumns(
        {
            name: col(name).cast("int")
            for name, dtype in calls.dtypes
            if dtype == "boolean"
        }
    )
