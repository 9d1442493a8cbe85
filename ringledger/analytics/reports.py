"""The five business reports.

Each report takes ``tallies``, a DataFrame of grouping keys and additive metrics.
:func:`compute_call_metrics` produces one row per call, and :func:`aggregate_call_metrics`
pre-aggregates those rows for all five reports. Standalone reports, the publishing job and the
streaming job therefore share one definition of each metric.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from ringledger.functions.measures import (
    has_outcome,
    rounded_mean_amount,
    observed_amount,
    percent,
    split_amount,
    sums,
)
from ringledger.operators.ordering import first_per_key, sort_by_measure
from ringledger.schema import OUTCOMES

TOP_AGENT_COUNT = 3

_GROUP_KEYS = ("language", "call_hour", "duration_bucket", "call_date", "agent_id")
_AMOUNT_COLUMNS = ("promises", "promised", "promised_large", "promised_oversized")


def compute_call_metrics(calls: DataFrame) -> DataFrame:
    """Compute additive report metrics for each stored call. The two flags mark which grouping keys a row has."""
    amount = observed_amount()
    regular, large, oversized = split_amount(amount)
    return calls.select(
        *_GROUP_KEYS,
        lit(True).alias("has_agent"),
        lit(True).alias("has_other_keys"),
        lit(1).alias("total_calls"),
        *(has_outcome(outcome).cast("int").alias(outcome) for outcome in OUTCOMES),
        amount.isNotNull().cast("int").alias("promises"),
        regular.alias("promised"),
        large.alias("promised_large"),
        oversized.alias("promised_oversized"),
    )


def aggregate_call_metrics(calls: DataFrame) -> DataFrame:
    """Aggregate call metrics by agent and, separately, by the remaining low-cardinality keys."""
    # Grouping sets would be equivalent, but Spark fails to reuse their cached result within a subquery.
    has_agent = col("has_agent")
    keys = [
        when(has_agent == (key == "agent_id"), col(key)).alias(key)
        for key in _GROUP_KEYS
    ]
    return (
        compute_call_metrics(calls)
        .withColumn("has_agent", explode(lit([True, False])))
        .groupBy(*keys, has_agent)
        .agg(
            (~has_agent).alias("has_other_keys"),
            *sums("total_calls", *OUTCOMES, *_AMOUNT_COLUMNS),
        )
    )


def upsert_metrics(tallies: DataFrame, updated_totals: DataFrame) -> DataFrame:
    """Upsert updated totals into the aggregated metrics and prune the agent rows to the top agents.

    Totals never decrease, so an agent can enter the top N only when its own total is updated. The result is
    therefore sufficient for the reports and the next upsert, and its size is independent of the number of agents.
    """
    latest = first_per_key(
        tallies.unionByName(updated_totals),
        [*_GROUP_KEYS, "has_agent"],
        [desc("total_calls")],
    )
    top_agent_totals = sort_by_measure(
        latest.filter("has_agent"), "total_calls", "agent_id"
    ).limit(TOP_AGENT_COUNT)
    return latest.filter(~col("has_agent")).unionByName(top_agent_totals)


def _totals_by(tallies: DataFrame, key: str, *metric_columns: str) -> DataFrame:
    rows_with_key = tallies.filter(
        "has_agent" if key == "agent_id" else "has_other_keys"
    )
    return rows_with_key.groupBy(key).agg(*sums("total_calls", *metric_columns))


def connect_rate_by_language(tallies: DataFrame) -> DataFrame:
    """Return the connect rate for each language, highest first."""
    rates = _totals_by(tallies, "language", "connected").select(
        "language",
        "total_calls",
        col("connected").alias("connected_calls"),
        percent(col("connected"), col("total_calls")).alias("connect_rate_pct"),
    )
    return sort_by_measure(rates, "connect_rate_pct", "language")


def callback_rate_by_hour(tallies: DataFrame, hours: int = 5) -> DataFrame:
    """Return the local hours with the highest callback request rate."""
    rates = _totals_by(tallies, "call_hour", "callback_requested").select(
        "call_hour",
        "total_calls",
        col("callback_requested").alias("callbacks"),
        percent(col("callback_requested"), col("total_calls")).alias(
            "callback_rate_pct"
        ),
    )
    return sort_by_measure(rates, "callback_rate_pct", "call_hour").limit(hours)


def duration_bucket_analysis(tallies: DataFrame) -> DataFrame:
    """Return each duration bucket's share of calls and mean non-imputed promised amount."""
    totals = _totals_by(tallies, "duration_bucket", *_AMOUNT_COLUMNS)
    grand_total = F.sum("total_calls").over(Window.partitionBy())
    mean_amount = rounded_mean_amount(
        *map(col, ("promised", "promised_large", "promised_oversized", "promises"))
    )
    buckets = totals.select(
        "duration_bucket",
        "total_calls",
        percent(col("total_calls"), grand_total).alias("pct_of_total"),
        mean_amount.alias("avg_amount_promised"),
    )
    return sort_by_measure(buckets, "total_calls", "duration_bucket")


def top_agents(tallies: DataFrame, agents: int = TOP_AGENT_COUNT) -> DataFrame:
    """Return the top agents by call volume, with call counts by outcome."""
    return sort_by_measure(
        _totals_by(tallies, "agent_id", *OUTCOMES), "total_calls", "agent_id"
    ).limit(agents)


def call_volume_by_date(tallies: DataFrame) -> DataFrame:
    """Count total and connected calls for each local date with calls, ordered by date."""
    return _totals_by(tallies, "call_date", "connected").orderBy("call_date")
