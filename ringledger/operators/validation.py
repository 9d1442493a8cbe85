"""Validate raw records, marking each as accepted or with the first rule that it fails.

The rules apply in this order:

1. ``missing_field``: a required field is null. An empty string counts as present.
2. ``duplicate``: an earlier record with the same call id was accepted.
3. ``bad_type``: a timestamp, outcome, language, amount or flag is malformed.

A record that passes rules 1 and 3 is *well-formed*. A rejected record doesn't reserve its id, so the
accepted record for an id is simply its first well-formed one, and no rule needs a sequential pass.
Since DataFrames are unordered, ``order`` lists the columns that define arrival order.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, lit, struct, when

from ringledger.functions.parsing import parse_amount, parse_flag, parse_timestamp
from ringledger.functions.reuse import cache_per_context
from ringledger.operators.joins import prefilter_by_keys
from ringledger.operators.ordering import first_per_key
from ringledger.operators.skew import find_hot_keys, with_key_aggregates
from ringledger.schema import (
    BAD_TYPE,
    DUPLICATE,
    LANGUAGES,
    MISSING_FIELD,
    OUTCOMES,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
)

ARRIVAL_ORDER = ("ingest_seq",)

# Placeholder used in the rejection log for records with no call id.
UNKNOWN_CALL_ID = "UNKNOWN"

# Checks applied to each field's non-null string values. Unlisted fields accept any string.
FIELD_CHECKS: dict[str, Callable[[Column], Column]] = {
    "start_time": lambda col: parse_timestamp(col).isNotNull(),
    "end_time": lambda col: parse_timestamp(col).isNotNull(),
    "call_outcome": lambda col: col.isin(*OUTCOMES),
    "language": lambda col: col.isin(*LANGUAGES),
    "amount_promised": lambda col: (col == "NaN") | parse_amount(col).isNotNull(),
    "retry_flag": lambda col: parse_flag(col).isNotNull(),
}


def to_string_fields(records: DataFrame) -> DataFrame:
    """Cast all ten record fields to strings for validation, adding missing columns as nulls."""
    existing_cols = set(records.columns)
    return records.withColumns(
        {
            name: (F.col(name) if name in existing_cols else lit(None)).cast("string")
            for name in RECORD_FIELDS
        }
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


@cache_per_context
def is_malformed(field: str) -> Column:
    """Return a condition that is true when the field is non-null and fails its check."""
    return F.col(field).isNotNull() & ~FIELD_CHECKS[field](F.col(field))


@cache_per_context
def lacks_required_field() -> Column:
    """Return a condition that is true when any required field is null."""
    return _any_of(F.col(field).isNull() for field in REQUIRED_FIELDS)


@cache_per_context
def record_error_reason() -> Column:
    """Return the row-level validation error: ``missing_field``, ``bad_type`` or null."""
    return when(lacks_required_field(), MISSING_FIELD).when(
        _any_of(map(is_malformed, FIELD_CHECKS)), BAD_TYPE
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records that pass row-level validation, without deduplicating."""
    return records.filter(record_error_reason().isNull())


def mark_duplicates(
    checked: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Apply the duplicate rule to records whose ``reason`` column already holds any row-level error.

    The ids in ``taken`` are treated as already accepted. They are unioned with the records and
    share their shuffle, which avoids a join.
    """
    reason = F.col("reason")
    arrival_key = struct(*order)
    df = checked.withColumn("_is_record", lit(True))
    if taken is not None:
        existing_ids = taken.select("call_id", lit(False).alias("_is_record"))
        df = df.unionByName(existing_ids, allowMissingColumns=True)

    aggs = {
        "_accepted_at": F.min(when(reason.isNull(), arrival_key)),
        "_is_new_id": bool_and("_is_record"),
    }
    is_duplicate = ~F.col("_is_new_id") | (arrival_key > F.col("_accepted_at"))
    final_reason = when(
        is_duplicate & (reason.isNull() | (reason == BAD_TYPE)), DUPLICATE
    ).otherwise(reason)
    with_aggs = with_key_aggregates(
        df,
        ["call_id"],
        aggs,
        find_hot_keys(checked, ["call_id"]),
        spread_by=arrival_key,
    )
    return (
        with_aggs.filter("_is_record")
        .withColumn("reason", final_reason)
        .drop("_is_record", *aggs)
    )


def validate(
    records: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    taken: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason`` column with the first rule that a record fails, or null if it is accepted."""
    if taken is not None:
        (taken,) = prefilter_by_keys(records.select("call_id"), taken)
    return mark_duplicates(
        records.withColumn("reason", record_error_reason()), order, taken
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the ``reason`` column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their rejection reasons."""
    return validated.filter(F.col("reason").isNotNull())


def validate_and_filter(
    records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, *, for_join: bool = False
) -> DataFrame:
    """Return the same rows as ``filter_accepted(validate(records))``, but drop invalid rows before the shuffle."""
    return first_per_key(
        filter_well_formed(records), ["call_id"], order, for_join=for_join
    )


def rejection_log(
    validated: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the ``order`` columns, call id and reason for each rejected record."""
    call_id = coalesce("call_id", lit(UNKNOWN_CALL_ID)).alias("call_id")
    return filter_rejected(validated).select(*order, call_id, "reason")
