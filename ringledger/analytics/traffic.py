"""Call traffic analytics by date and time, disposition code, duration and concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lag,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from ringledger.functions.measures import (
    connect_rate,
    observed_amount,
    outcome_count,
    outcome_counts,
    percent,
    sums,
    total_calls,
)
from ringledger.functions.times import MICROS_PER_HOUR, from_micros, to_micros
from ringledger.operators.intervals import explode_boundaries, count_open_intervals
from ringledger.operators.ordering import SUM, Running
from ringledger.session import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_DURATIONS_PER_SLICE = 100_000


def metrics_cube(
    calls: DataFrame,
    dimensions: Sequence[str] = ("call_date", "language", "duration_bucket"),
) -> DataFrame:
    """Compute the report metrics for every subset of the dimensions. Rolled-up dimensions are null.

    Calls are pre-aggregated by all dimensions, so the cube expands the aggregated rows rather than every call.
    """
    aggregated_df = calls.groupBy(*dimensions).agg(
        total_calls(),
        outcome_count("connected"),
        outcome_count("callback_requested"),
        count(observed_amount()).alias("promises"),
        F.sum(observed_amount()).alias("promised"),
    )
    cube_df = aggregated_df.cube(*dimensions).agg(
        *sums("total_calls", "connected", "callback_requested", "promises", "promised")
    )
    return cube_df.select(
        *dimensions,
        "total_calls",
        "connected",
        col("callback_requested").alias("callbacks"),
        connect_rate(),
        percent(col("total_calls"), calls.select(count("*")).scalar()).alias(
            "pct_of_total"
        ),
        try_divide("promised", "promises").alias("avg_amount_promised"),
    )


def weekday_hour_rates(calls: DataFrame) -> DataFrame:
    """Compute connect and callback rates for all 168 hours of the week. Weekday 1 is Monday."""
    join_keys = ["weekday_no", "call_hour"]
    week_hours_df = calls.sparkSession.range(
        1, _DAYS_PER_WEEK + 1, numPartitions=1
    ).select(
        col("id").cast("int").alias("weekday_no"),
        explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))).alias("call_hour"),
    )
    counts_df = (
        calls.withColumn("weekday_no", weekday("call_date") + 1)
        .groupBy(*join_keys)
        .agg(
            total_calls(),
            outcome_count("connected"),
            outcome_count("callback_requested"),
        )
    )
    return week_hours_df.join(counts_df, join_keys, "left").select(
        *join_keys,
        (col("weekday_no") > 5).alias("is_weekend"),
        coalesce("total_calls", lit(0)).alias("total_calls"),
        connect_rate(),
        percent(col("callback_requested"), col("total_calls")).alias(
            "callback_rate_pct"
        ),
    )


def daily_volume_trend(calls: DataFrame) -> DataFrame:
    """Count daily calls per language, with a 7-day moving average, week-over-week change and running total.

    Missing dates within the table's date range are filled with zero.
    """
    counts_df = materialize(calls.groupBy("language", "call_date").agg(total_calls()))
    date_range = counts_df.select(
        sequence(F.min("call_date"), F.max("call_date"))
    ).scalar()
    languages_df = (
        counts_df.select("language").distinct().withColumn("span", date_range)
    )
    date_spine_df = languages_df.select(
        "language", explode("span").alias("call_date"), lit(0).alias("total_calls")
    )
    daily_df = (
        counts_df.unionByName(date_spine_df)
        .groupBy("language", "call_date")
        .agg(*sums("total_calls"))
    )

    window = Window.partitionBy("language").orderBy("call_date")
    return daily_df.withColumns(
        {
            "avg_calls_7d": avg("total_calls").over(
                window.rowsBetween(1 - _DAYS_PER_WEEK, 0)
            ),
            "change_from_last_week": col("total_calls")
            - lag("total_calls", _DAYS_PER_WEEK).over(window),
            "running_calls": F.sum("total_calls").over(window),
        }
    )


def disposition_outcomes(calls: DataFrame) -> DataFrame:
    """Compute call counts by outcome and the mean non-imputed promised amount for each disposition code."""
    return calls.groupBy("disposition_code").agg(
        total_calls(),
        *outcome_counts(),
        avg(observed_amount()).alias("avg_amount_promised"),
    )


def duration_percentiles(
    calls: DataFrame,
    groups: Sequence[str] = ("language", "call_outcome"),
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of call duration, excluding negative durations.

    Spark's built-in exact percentile holds a group's values in memory. This uses a cumulative
    histogram instead, which has one row per duration in seconds regardless of the number of calls.
    """
    duration = col("call_duration_seconds")
    histogram_df = materialize(
        calls.filter(duration >= 0)
        .groupBy(*groups, duration)
        .agg(count("*").alias("calls"))
    )
    cumulative_count = Running(
        "calls_so_far", SUM, col("calls"), duration, inclusive=True
    )
    group_totals_df = histogram_df.groupBy(*groups).agg(
        F.sum("calls").alias("total_calls")
    )
    percentiles = [
        F.min(
            when(col("calls_so_far") * 100 >= col("total_calls") * p, duration)
        ).alias(f"p{p}_seconds")
        for p in percents
    ]
    return (
        cumulative_count.over_ranges(histogram_df, groups, _DURATIONS_PER_SLICE)
        .join(group_totals_df, list(groups))
        .groupBy(*groups, "total_calls")
        .agg(*percentiles, F.max(duration).alias("max_seconds"))
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Return each local date's peak concurrency, measured at its calls' start times, and when it first occurred."""
    valid_df = calls.filter(col("end_time_ist") > col("start_time_ist"))
    start = to_micros(col("start_time_ist"))
    end = to_micros(col("end_time_ist"))
    boundaries_df = (
        explode_boundaries(valid_df, ["call_date"], start, end)
        .groupBy("call_date", "at")
        .agg(*sums("opened", "closed"))
    )
    concurrency_df = count_open_intervals("load").over_ranges(
        materialize(boundaries_df), [], MICROS_PER_HOUR
    )
    return (
        concurrency_df.filter(col("opened") > 0)
        .groupBy("call_date")
        .agg(
            F.sum("opened").alias("calls_started"),
            F.max("load").alias("peak_calls"),
            from_micros(min_by("at", struct(-col("load"), "at"))).alias("peak_at"),
        )
    )
