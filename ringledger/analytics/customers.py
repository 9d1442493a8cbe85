"""Customer contact history: summaries, callback follow-ups and contact frequency violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from ringledger.functions.measures import has_outcome, outcome_count, sums, total_calls
from ringledger.functions.times import (
    MICROS_PER_HOUR,
    from_micros,
    seconds_between,
    to_micros,
)
from ringledger.operators.intervals import explode_boundaries, count_open_intervals
from ringledger.operators.ordering import MIN, Running


def contact_summary(calls: DataFrame) -> DataFrame:
    """Summarize attempts, connects, first and last call, latest promise and most used language per phone number."""
    last_call = struct("start_time_ist", "call_id", "call_outcome")
    last_promise = when(
        ~col("is_amount_imputed"),
        struct("start_time_ist", "call_id", "amount_promised"),
    )
    per_language = calls.groupBy("customer_phone", "language").agg(
        total_calls(),
        outcome_count("connected"),
        F.min("start_time_ist").alias("first_call_at"),
        F.max(last_call).alias("last_call"),
        F.max(last_promise).alias("last_promise"),
    )
    return per_language.groupBy("customer_phone").agg(
        *sums("total_calls", "connected"),
        F.min("first_call_at").alias("first_call_at"),
        F.max("last_call")["start_time_ist"].alias("last_call_at"),
        F.max("last_call")["call_outcome"].alias("last_outcome"),
        F.max("last_promise")["amount_promised"].alias("last_amount_promised"),
        F.max(struct("total_calls", "language"))["language"].alias("main_language"),
    )


def callback_follow_up(calls: DataFrame) -> DataFrame:
    """Match each callback request to the next call to the same phone number, if any.

    This is a forward as-of join, computed by scanning each number's calls in reverse time order.
    Every call emits a candidate row, and each request also emits a probe row. Probes sort before
    candidates with the same timestamp, so they match only strictly later calls.
    """
    roles = when(has_outcome("callback_requested"), lit([False, True])).otherwise(
        lit([True])
    )
    candidate = when(
        col("is_answer"), struct("start_time_ist", "call_id", "call_outcome")
    )
    next_call = Running(
        "next_call",
        MIN,
        candidate,
        -to_micros(col("start_time_ist")),
        ["is_answer", "call_id"],
    )
    with_next_call = next_call.over_skewed_keys(
        calls.withColumn("is_answer", explode(roles)), ["customer_phone"]
    )
    return with_next_call.filter(~col("is_answer")).select(
        "call_id",
        "customer_phone",
        col("next_call.call_id").alias("next_call_id"),
        col("next_call.call_outcome").alias("next_outcome"),
        seconds_between(col("start_time_ist"), col("next_call.start_time_ist")).alias(
            "wait_seconds"
        ),
    )


def over_contacted(calls: DataFrame, limit: int = 3) -> DataFrame:
    """Return the phone numbers called more than ``limit`` times in any 24-hour period.

    Each call opens a 24-hour interval, and overlapping intervals are counted. A sliding window would
    rescan its frame for every call, which takes quadratic time for a number stuck in a dialling loop.
    """
    start = to_micros(col("start_time_ist"))
    events = explode_boundaries(
        calls, ["customer_phone", "call_id"], start, start + 24 * MICROS_PER_HOUR
    )
    rolling_counts = count_open_intervals("calls_24h", ["call_id"]).over_skewed_keys(
        events, ["customer_phone"]
    )
    return (
        rolling_counts.filter(col("opened") > 0)
        .groupBy("customer_phone", "at")
        .agg(*sums("opened"), F.max("calls_24h").alias("calls_24h"))
        .filter(col("calls_24h") > limit)
        .groupBy("customer_phone")
        .agg(
            F.sum("opened").alias("calls_over_limit"),
            F.max("calls_24h").alias("max_calls_24h"),
            from_micros(F.min("at")).alias("first_over_at"),
        )
    )
