"""Audits of the stored calls: plausibility checks and full refresh diffs."""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    right,
    struct,
    translate,
    when,
)

from ringledger.functions.measures import total_calls
from ringledger.functions.parsing import matches
from ringledger.operators.bloom import BloomFilter
from ringledger.operators.dedup import find_duplicate_rows
from ringledger.operators.enrichment import enrich
from ringledger.operators.validation import validate_and_filter
from ringledger.schema import CALL_COLUMNS, DISPOSITION_CODES
from ringledger.sources.store import Store

LOADED_IDS = "loaded_ids"

# Source attributes of a call other than its id, agent, phone number and start time.
DETAIL_COLUMNS = (
    "end_time_ist",
    "call_outcome",
    "language",
    "disposition_code",
    "amount_promised",
    "retry_flag",
    "is_amount_imputed",
)

_PHONE_PATTERN = "[0-9]{10}"
_DEVANAGARI_DIGITS = "०१२३४५६७८९"

# A phone number may be preceded by a trunk prefix or a country code, like 0, 91 or 0091.
_MAX_PREFIX_LENGTH = 4


def find_implausible_calls(calls: DataFrame) -> DataFrame:
    """Run plausibility checks that validation doesn't cover, returning one row per call and failed check."""
    checks = {
        "ends_before_start": col("end_time_ist") < col("start_time_ist"),
        "negative_amount": col("amount_promised") < 0,
        "empty_agent": col("agent_id") == "",
        "bad_phone": ~matches(col("customer_phone"), _PHONE_PATTERN),
        "unknown_disposition": ~col("disposition_code").isin(*DISPOSITION_CODES),
    }
    findings = array(*(when(condition, name) for name, condition in checks.items()))
    return calls.select("call_id", explode(findings).alias("finding")).filter(
        col("finding").isNotNull()
    )


def find_double_logged_calls(calls: DataFrame) -> DataFrame:
    """Find calls with the same agent, phone number and start time as a call with a smaller id.

    Deduplication compares only ids, so it misses a call logged under two different ids.
    ``differing_columns`` lists the detail columns that differ from the first call; it is empty for an exact duplicate.
    """
    natural_key = ["agent_id", "customer_phone", "start_time_ist"]
    keyed_calls = calls.select(
        "call_id", *natural_key, struct("call_id", *DETAIL_COLUMNS).alias("own")
    )
    diff_columns = [
        when(col("own")[name] != col("first")[name], name) for name in DETAIL_COLUMNS
    ]
    return find_duplicate_rows(
        keyed_calls, natural_key, "own", original="first"
    ).select(
        "call_id",
        *natural_key,
        col("first.call_id").alias("first_call_id"),
        concat_ws(",", *diff_columns).alias("differing_columns"),
    )


def find_phone_format_variants(calls: DataFrame) -> DataFrame:
    """Find phone numbers in nonstandard formats, which fragment a customer's call history.

    ``plain_number`` is the normalized ten-digit number, or null if the value can't be normalized,
    and ``plain_calls`` counts the calls stored under that normalized number.
    """
    phone_counts = calls.groupBy("customer_phone").agg(total_calls())
    digits = regexp_replace(
        translate("customer_phone", _DEVANAGARI_DIGITS, string.digits), "[^0-9]", ""
    )
    normalized_phone = when(
        length(digits).between(10, 10 + _MAX_PREFIX_LENGTH), right(digits, lit(10))
    )
    # Fall back to the raw value as the join key when normalization fails, to avoid skew from null keys.
    is_normalized = matches(col("customer_phone"), _PHONE_PATTERN)
    normalized_counts = phone_counts.filter(is_normalized).toDF(
        "known_number", "plain_calls"
    )
    return (
        phone_counts.filter(~is_normalized)
        .withColumn("plain_number", normalized_phone)
        .join(
            normalized_counts,
            coalesce("plain_number", "customer_phone") == col("known_number"),
            "left",
        )
        .select("customer_phone", "total_calls", "plain_number", "plain_calls")
        .fillna({"plain_calls": 0})
    )


def compare_calls(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each call id as ``added``, ``removed``, ``unchanged`` or ``changed``, listing any changed columns."""
    value_columns = [name for name in CALL_COLUMNS if name != "call_id"]
    old = stored.select("call_id", struct(*value_columns).alias("old"))
    new = incoming.select("call_id", struct(*value_columns).alias("new"))
    diff_columns = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in value_columns
    ]
    status = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("unequal") == "", "unchanged")
        .otherwise("changed")
    )
    return (
        old.join(new, "call_id", "full")
        .withColumn("unequal", concat_ws(",", *diff_columns))
        .withColumns(
            {
                "status": status,
                "changed_columns": when(status == "changed", col("unequal")),
            }
        )
        .select("call_id", "status", "changed_columns")
    )


def preview_refresh(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Preview how a full refresh from a raw batch would change the stored calls, using :func:`compare_calls`."""
    return compare_calls(stored, enrich(validate_and_filter(records, for_join=True)))


def summarize_loaded_ids(store: Store, calls: DataFrame) -> None:
    """Save a Bloom filter of the call ids (a few bytes per call) for :func:`screen_ids`."""
    with store.update() as update:
        update.replace(LOADED_IDS, BloomFilter.of(calls, "call_id").table)


def screen_ids(store: Store, records: DataFrame) -> DataFrame:
    """Flag whether each call id in a batch may already be loaded, using only the saved Bloom filter."""
    id_counts = (
        records.filter(col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(count("*").alias("records"))
    )
    return BloomFilter(store.read(LOADED_IDS)).screen(
        id_counts, "call_id", "maybe_stored"
    )
