"""Forecast hourly call volume per language, for line and agent capacity planning.

Each forecast is the product of the weekday's average volume, a recent level adjustment, the
language's share of calls, and the hour's share of that language's daily volume. Recent days are
weighted most, and days with no calls are treated as outages rather than zero demand.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    sequence,
    try_divide,
)

from ringledger.session import materialize

# Exponential decay half-lives in days: long for seasonal patterns, short for the overall level.
_PATTERN_HALF_LIFE = 21
_LEVEL_HALF_LIFE = 4

# Each language's hourly distribution is smoothed towards the overall one, weighted as this many calls.
_SMOOTHING_PRIOR_CALLS = 2000.0

_HOURLY_KEYS = ("language", "call_date", "call_hour")
_WEEK = timedelta(days=7)


def hourly_counts(calls: DataFrame) -> DataFrame:
    """Count ``calls`` per language, local date and hour."""
    return calls.groupBy(*_HOURLY_KEYS).agg(count("*").alias("calls"))


def _decay_weight(max_date: date, half_life: int) -> Column:
    return F.pow(0.5, datediff(lit(max_date), "call_date") / half_life)


def _expected_weekday_volume(
    history: DataFrame, max_date: date, covers_a_week: bool
) -> Column:
    """Return the expected call volume on ``call_date``.

    A weekday with no calls is treated as closed if ``covers_a_week``, and otherwise gets the mean volume.
    """
    pattern_weight = _decay_weight(max_date, _PATTERN_HALF_LIFE)
    level_weight = _decay_weight(max_date, _LEVEL_HALF_LIFE)
    calls = col("calls")
    weekday_stats = (
        history.groupBy("call_date")
        .agg(F.sum(calls).alias("calls"))
        .groupBy(F.weekday("call_date").alias("weekday"))
        .agg(
            coalesce(
                try_divide(F.sum(pattern_weight * calls), F.sum(pattern_weight)),
                lit(0.0),
            ).alias("usual"),
            F.sum(level_weight * calls).alias("recent_calls"),
            F.sum(level_weight).alias("recent_days"),
        )
        .collect()
    )
    level = sum(row.recent_calls for row in weekday_stats) / sum(
        row.usual * row.recent_days for row in weekday_stats
    )
    volumes = {row.weekday: level * row.usual for row in weekday_stats}
    default_volume = 0.0 if covers_a_week else sum(volumes.values()) / len(volumes)
    return get(
        lit([volumes.get(weekday, default_volume) for weekday in range(7)]),
        F.weekday("call_date"),
    )


def forecast(
    history: DataFrame, languages: DataFrame, start_date: date, days: int = 7
) -> DataFrame:
    """Compute hourly ``forecast_calls`` per language for ``days`` days, given :func:`hourly_counts` history."""
    dates = sequence(lit(start_date), lit(start_date + timedelta(days - 1)))
    grid = languages.withColumn("call_date", explode(dates))
    grid = grid.withColumn("call_hour", explode(sequence(lit(0), lit(23))))
    min_date, max_date = history.agg(F.min("call_date"), F.max("call_date")).collect()[
        0
    ]
    if max_date is None:
        return grid.withColumn("forecast_calls", lit(0.0))

    weighted_calls = F.sum(_decay_weight(max_date, _PATTERN_HALF_LIFE) * col("calls"))
    for name, keys in {
        "of_language": ["language"],
        "of_hour": ["call_hour"],
        "own": ["language", "call_hour"],
    }.items():
        grid = grid.join(
            history.groupBy(*keys).agg(weighted_calls.alias(name)), keys, "left"
        ).fillna({name: 0.0})

    weighted_total = history.select(weighted_calls).scalar()
    language_share = col("of_language") / weighted_total
    hour_share = (
        col("own") + _SMOOTHING_PRIOR_CALLS * col("of_hour") / weighted_total
    ) / (col("of_language") + _SMOOTHING_PRIOR_CALLS)
    volume = _expected_weekday_volume(
        history, max_date, covers_a_week=start_date - min_date >= _WEEK
    )
    return grid.select(
        *_HOURLY_KEYS, (volume * language_share * hour_share).alias("forecast_calls")
    )


def backtest_last_week(calls: DataFrame) -> DataFrame:
    """Forecast the last seven days from the earlier data, and return the forecast alongside ``actual_calls``.

    The week ends on the latest call date, so filter out calls that are future-dated by clock skew first.
    """
    counts = materialize(hourly_counts(calls))
    end_date = counts.agg(F.max("call_date")).collect()[0][0] or date.today()
    start_date = end_date - _WEEK + timedelta(1)
    predicted = forecast(
        counts.filter(col("call_date") < start_date),
        counts.select("language").distinct(),
        start_date,
    )
    actual = coalesce("calls", lit(0)).alias("actual_calls")
    return predicted.join(counts, list(_HOURLY_KEYS), "left").select(
        *_HOURLY_KEYS, actual, "forecast_calls"
    )
