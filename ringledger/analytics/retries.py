"""Retry chain analysis: attempt numbering and retry effectiveness.

Each phone number's calls are ordered by start time, then call ID. A call starts a new chain if it is
the number's first call or is not flagged as a retry; otherwise it continues the previous call's chain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    first,
    lag,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
)

from ringledger.functions.measures import (
    connect_rate,
    has_outcome,
    outcome_count,
    total_calls,
)
from ringledger.functions.times import to_micros
from ringledger.operators.ordering import MAX, Running
from ringledger.operators.skew import RangeBuckets, bucket_hot_keys

_PHONE_COLUMN = "customer_phone"
_CALL_ORDER = ("start_time_ist", "call_id")
_CHAIN_COLUMNS = (
    "first_call_id",
    "attempt_no",
    "previous_outcome",
    "chain_calls",
    "chain_connected",
)


def _link_retry_chains(
    segments: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Link consecutive segments into retry chains. A segment is one call or a previously linked run of calls.

    Each segment has the ``call_id`` and ``retry_flag`` of its first call, the ``call_outcome`` of its last,
    a ``calls`` count, and a ``connected`` flag that is true if any of its calls connected.
    """
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    chain_window = Window.partitionBy(*keys, "chain_no").orderBy(*order_by)
    full_chain_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return segments.withColumn(
        "chain_no", count_if(~col("retry_flag")).over(key_window)
    ).withColumns(
        {
            "first_call_id": first("call_id").over(full_chain_window),
            "attempt_no": F.sum("calls").over(chain_window) - col("calls") + 1,
            "previous_outcome": lag("call_outcome").over(chain_window),
            "chain_calls": F.sum("calls").over(full_chain_window),
            "chain_connected": bool_or("connected").over(full_chain_window),
        }
    )


def _link_skewed_retry_chains(calls: DataFrame, buckets: RangeBuckets) -> DataFrame:
    """Link retry chains for hot keys within each range bucket, then merge them across bucket boundaries.

    Only a bucket's first and last run can belong to a longer chain, so the second pass processes at most
    two rows for each of a bounded number of buckets. All other keys are complete after the first pass.
    """
    bucket_keys = [_PHONE_COLUMN, "slice"]
    bucketed = calls.withColumn("slice", buckets.number)
    local_chains = _link_retry_chains(
        bucketed, bucket_keys, _CALL_ORDER
    ).withColumnRenamed("chain_no", "run_no")

    runs = local_chains.filter(
        buckets.where & (col("attempt_no") == col("chain_calls"))
    ).select(
        *bucket_keys,
        "run_no",
        col("first_call_id").alias("call_id"),
        (col("run_no") == 0).alias("retry_flag"),
        "call_outcome",
        col("chain_calls").alias("calls"),
        col("chain_connected").alias("connected"),
        (col("run_no") == F.max("run_no").over(Window.partitionBy(*bucket_keys))).alias(
            "is_last"
        ),
    )
    boundary_runs = (
        _link_retry_chains(
            runs.filter(col("retry_flag") | col("is_last")),
            [_PHONE_COLUMN],
            ["slice", "run_no"],
        )
        .groupBy(*bucket_keys)
        .agg(
            map_from_entries(
                collect_list(struct("run_no", struct(*_CHAIN_COLUMNS)))
            ).alias("edges")
        )
    )
    boundary_run = try_element_at("edges", "run_no")
    merged_columns = {
        name: coalesce(boundary_run[name], name)
        for name in ("first_call_id", "chain_calls", "chain_connected")
    }
    return local_chains.join(broadcast(boundary_runs), bucket_keys, "left").withColumns(
        {
            **merged_columns,
            "attempt_no": col("attempt_no")
            + coalesce(boundary_run["attempt_no"] - 1, lit(0)),
            "previous_outcome": coalesce(
                "previous_outcome", boundary_run["previous_outcome"]
            ),
        }
    )


def number_attempts(calls: DataFrame) -> DataFrame:
    """Return each call's attempt number, previous outcome and chain-level summary columns."""
    segments = calls.withColumns(
        {"calls": lit(1), "connected": has_outcome("connected")}
    )
    buckets = bucket_hot_keys(calls, [_PHONE_COLUMN], _CALL_ORDER)
    linked = (
        _link_retry_chains(segments, [_PHONE_COLUMN], _CALL_ORDER)
        if buckets is None
        else _link_skewed_retry_chains(segments, buckets)
    )
    return linked.select("call_id", "call_outcome", *_CHAIN_COLUMNS)


def chains(calls: DataFrame) -> DataFrame:
    """Return each call's attempt number with its chain's first call ID, call count and connected flag."""
    return number_attempts(calls).select(
        "call_id", "first_call_id", "attempt_no", "chain_calls", "chain_connected"
    )


def effectiveness(calls: DataFrame) -> DataFrame:
    """Compute the connect rate by attempt number and previous outcome."""
    counts = (
        number_attempts(calls)
        .groupBy("attempt_no", "previous_outcome")
        .agg(total_calls(), outcome_count("connected"))
    )
    return counts.select("*", connect_rate())


def _count_transitions(calls: DataFrame) -> DataFrame:
    """Count outcome transitions from a failed call to the retry that follows it, per language."""
    call = struct("start_time_ist", "call_id", "language", "call_outcome")
    previous_call = Running(
        "previous", MAX, call, to_micros(col("start_time_ist")), ties=["call_id"]
    )
    return (
        previous_call.over_skewed_keys(calls, [_PHONE_COLUMN])
        .filter(col("retry_flag") & (col("previous.call_outcome") != "connected"))
        .groupBy(
            col("previous.language").alias("language"),
            col("previous.call_outcome").alias("last_outcome"),
            col("call_outcome").alias("next_outcome"),
        )
        .agg(count("*").alias("steps"))
    )


def _step_connect_probabilities(matrix: Column, probabilities: Column) -> Column:
    """Given each outcome's probability of connecting within n retries, compute it for n + 1 retries."""

    def add_successes(acc: Column, transition: Column) -> Column:
        next_probability = coalesce(
            try_element_at(probabilities, transition.next_outcome), lit(0.0)
        )
        return acc + transition.steps * when(
            transition.next_outcome == "connected", 1.0
        ).otherwise(next_probability)

    return transform_values(
        matrix, lambda _, row: aggregate(row.moves, lit(0.0), add_successes) / row.steps
    )


def connect_probability(calls: DataFrame, most_retries: int = 10) -> DataFrame:
    """Estimate the probability of connecting within 1 to ``most_retries`` retries of a failed call.

    Outcomes are modelled as a Markov chain per language, with ``connected`` as the absorbing state.
    The transition matrix has one entry per pair of outcomes (twelve for the four valid outcomes),
    so it fits in a single DataFrame row.
    """
    transitions = sort_array(collect_list(struct("next_outcome", "steps")))
    matrices = (
        _count_transitions(calls)
        .repartition("language")
        .groupBy("language", "last_outcome")
        .agg(
            struct(F.sum("steps").alias("steps"), transitions.alias("moves")).alias(
                "out"
            )
        )
        .groupBy("language")
        .agg(
            map_from_entries(collect_list(struct("last_outcome", "out"))).alias(
                "matrix"
            )
        )
    )
    probabilities_by_retries = aggregate(
        sequence(lit(1), lit(most_retries)),
        array(lit(None).cast("map<string,double>")),
        lambda acc, _: array_append(
            acc, _step_connect_probabilities(col("matrix"), element_at(acc, -1))
        ),
    )
    return (
        matrices.select(
            "*", posexplode(probabilities_by_retries).alias("retries", "chances")
        )
        .select("*", explode("chances").alias("last_outcome", "connect_chance"))
        .withColumn("observed_steps", try_element_at("matrix", "last_outcome")["steps"])
        .select(
            "language", "last_outcome", "retries", "observed_steps", "connect_chance"
        )
    )
