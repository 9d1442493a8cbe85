"""Agent performance: scorecards, daily rankings, occupancy, dropped-call spikes and review samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from ringledger.functions.measures import (
    connect_rate,
    observed_amount,
    outcome_count,
    quotient,
    sums,
    total_calls,
)
from ringledger.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, to_micros
from ringledger.operators.intervals import explode_boundaries, count_open_intervals
from ringledger.operators.ordering import SUM, Running, top_n_per_key
from ringledger.operators.sampling import sample_per_group
from ringledger.operators.skew import window_by


def _volume_ranks(calls: DataFrame) -> DataFrame:
    """Return the rank of each distinct per-agent call count. For n calls there are at most sqrt(2n) such counts."""
    volumes = (
        calls.groupBy("agent_id")
        .agg(total_calls())
        .groupBy("total_calls")
        .agg(count("*").alias("agents"))
    )
    cumulative = Running(
        "busier_agents", SUM, col("agents"), -col("total_calls")
    ).over_keys(volumes, [])
    return cumulative.select(
        "total_calls", (coalesce("busier_agents", lit(0)) + 1).alias("volume_rank")
    )


def scorecard(calls: DataFrame) -> DataFrame:
    """Compute each agent's call volume and rank, connect rate, customer count, mean duration and total promised.

    Calls with a negative duration are excluded from the mean duration.
    """
    seconds = when(
        col("call_duration_seconds") >= 0, col("call_duration_seconds").cast("double")
    )
    per_customer = calls.groupBy("agent_id", "customer_phone").agg(
        total_calls(),
        outcome_count("connected"),
        count(seconds).alias("timed_calls"),
        F.sum(seconds).alias("seconds"),
        count(observed_amount()).alias("promises"),
        F.sum(observed_amount()).alias("promised"),
    )
    per_agent = per_customer.groupBy("agent_id").agg(
        count("*").alias("customers"),
        *sums(
            "total_calls", "connected", "timed_calls", "seconds", "promises", "promised"
        ),
    )
    return per_agent.join(broadcast(_volume_ranks(calls)), "total_calls").select(
        "agent_id",
        "total_calls",
        "connected",
        "customers",
        connect_rate(),
        try_divide("seconds", "timed_calls").alias("avg_duration_seconds"),
        "promises",
        coalesce("promised", lit(0.0)).alias("total_promised"),
        "volume_rank",
    )


def busiest_by_day_and_language(calls: DataFrame, agents: int = 3) -> DataFrame:
    """Return the top agents by call volume for each local date and language."""
    group_keys = ["call_date", "language"]
    volumes = calls.groupBy(*group_keys, "agent_id").agg(
        total_calls(), outcome_count("connected")
    )
    top_agents = top_n_per_key(
        volumes, group_keys, [desc("total_calls"), desc("agent_id")], agents
    )
    return top_agents.select(
        *group_keys, "place", "agent_id", "total_calls", "connected"
    )


def dropped_call_spikes(
    calls: DataFrame, baseline_days: int = 28, factor: int = 3, least_drops: int = 5
) -> DataFrame:
    """Compare each agent's daily dropped calls with that agent's trailing baseline.

    A day is a spike if it has at least ``least_drops`` drops and more than ``factor`` times the expected count.
    """
    daily_counts = calls.groupBy("agent_id", "call_date").agg(
        total_calls(), outcome_count("dropped")
    )
    baseline_window = (
        window_by("agent_id")
        .orderBy(unix_date("call_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "baseline_calls": coalesce(
                F.sum("total_calls").over(baseline_window), lit(0)
            ),
            "baseline_dropped": coalesce(
                F.sum("dropped").over(baseline_window), lit(0)
            ),
        }
    )
    # Both sides are multiplied by baseline_calls, which keeps the comparison exact.
    expected = col("total_calls").cast("decimal(19,0)") * col("baseline_dropped")
    actual = col("dropped").cast("decimal(19,0)") * col("baseline_calls")
    return with_baseline.withColumns(
        {
            "expected_dropped": try_divide(expected.cast("double"), "baseline_calls"),
            "is_spike": (col("dropped") >= least_drops) & (actual > expected * factor),
        }
    )


def occupancy(calls: DataFrame) -> DataFrame:
    """Compute occupancy per agent and local date, accounting for concurrent calls.

    Calls are split at midnight and count towards every date they span. ``talk_seconds`` is the sum
    of the segment durations, ``busy_seconds`` is the time with at least one active call, and
    ``peak_calls`` is the peak concurrency. Calls with zero or negative duration are excluded.
    """
    day_keys = ["agent_id", "call_date"]
    dates = sequence(
        *(
            unix_date(col(name).cast("date"))
            for name in ("start_time_ist", "end_time_ist")
        )
    )
    midnight = col("day_no").cast("long") * MICROS_PER_DAY
    start = greatest(to_micros(col("start_time_ist")) - midnight, lit(0))
    end = least(to_micros(col("end_time_ist")) - midnight, lit(MICROS_PER_DAY))
    segments = calls.filter(col("end_time_ist") > col("start_time_ist")).withColumn(
        "day_no", explode(dates)
    )
    nonempty = segments.filter(end > start).withColumn(
        "call_date", date_from_unix_date("day_no")
    )
    events = (
        explode_boundaries(nonempty, day_keys, start, end)
        .groupBy(*day_keys, "at")
        .agg(*sums("opened", "closed"))
    )
    # Rows per agent and day are bounded by the number of seconds in a day, regardless of call volume.
    concurrency = count_open_intervals("load").over_keys(events, day_keys)

    # Each duration is end minus start, so the total duration is a signed sum of the boundary timestamps.
    event_time = col("at").cast("decimal(19,0)")
    delta = col("opened") - col("closed")
    busy_delta = (col("load") > 0).cast("int") - (col("load") - delta > 0).cast("int")
    return concurrency.groupBy(*day_keys).agg(
        F.sum("opened").alias("total_calls"),
        quotient(-F.sum(event_time * delta), MICROS_PER_SECOND).alias("talk_seconds"),
        quotient(-F.sum(event_time * busy_delta), MICROS_PER_SECOND).alias(
            "busy_seconds"
        ),
        F.max("load").alias("peak_calls"),
    )


def review_sample(calls: DataFrame, size: int = 5, seed: int = 42) -> DataFrame:
    """Return a reproducible random sample of calls for review, stratified by agent and outcome."""
    group_keys = ["agent_id", "call_outcome"]
    sampled = sample_per_group(
        calls.select(*group_keys, "call_id"), group_keys, ["call_id"], size, seed
    )
    return sampled.select(
        *group_keys, "sample_no", "call_id", col("group_size").alias("group_calls")
    )
