"""Rank calls by how anomalous their combination of time, outcome, duration, disposition code and amount is.

Each feature is bucketed into a few categories, whose frequencies are estimated from the calls conditional
on other features: a ten-minute call is normal if it connected, but anomalous if nobody answered.
A feature's surprisal is log2 of the ratio of the most common category's count to its own category's
count, given the same conditioning values. The ``surprise`` column is the sum over all features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    floor,
    lit,
    log2,
    signum,
    struct,
    when,
)

from ringledger.functions.parsing import is_finite
from ringledger.operators.joins import join_lookup
from ringledger.operators.ordering import SUM, Running
from ringledger.schema import DISPOSITION_CODES, OUTCOMES
from ringledger.session import materialize

# Maps each scored feature to the features it is conditioned on.
_CONDITIONING_FEATURES = {
    "hour": ("weekend",),
    "outcome": ("hour",),
    "length": ("outcome",),
    "code": ("outcome",),
    "amount": ("outcome", "code"),
}
_OUTPUT_COLUMNS = (
    "agent_id",
    "start_time_ist",
    "call_outcome",
    "call_duration_seconds",
    "disposition_code",
    "amount_promised",
)


def _signed_log2_bucket(number: Column) -> Column:
    """Bucket a number on a log2 scale, preserving its sign."""
    value = number.cast("double")
    return (signum(value) * floor(log2(1 + F.abs(value)))).cast("int")


def _known_or_other(column: str, known_values: tuple[str, ...]) -> Column:
    return when(col(column).isin(*known_values), col(column)).otherwise("other")


def _categorical_features() -> dict[str, Column]:
    amount = col("amount_promised")
    amount_bucket = when(col("is_amount_imputed"), "none").when(
        is_finite(amount), _signed_log2_bucket(amount).cast("string")
    )
    return {
        "weekend": col("is_weekend"),
        "hour": col("call_hour"),
        "outcome": _known_or_other("call_outcome", OUTCOMES),
        "length": _signed_log2_bucket(col("call_duration_seconds")),
        "code": _known_or_other("disposition_code", DISPOSITION_CODES),
        "amount": amount_bucket.otherwise("other"),
    }


def _score_patterns(patterns: DataFrame) -> DataFrame:
    """Score feature combinations from their counts. Their cardinality is bounded regardless of call volume."""
    input_cols, surprisals = patterns.columns, []
    for feature, conditioning_cols in _CONDITIONING_FEATURES.items():
        count_col = f"{feature}_calls"
        patterns = patterns.withColumn(
            count_col,
            F.sum("count").over(Window.partitionBy(*conditioning_cols, feature)),
        )
        bits = log2(
            F.max(count_col).over(Window.partitionBy(*conditioning_cols))
            / col(count_col)
        )
        surprisals.append(struct(bits.alias("bits"), lit(feature).alias("aspect")))
    return patterns.withColumn("surprises", array(*surprisals)).select(
        *input_cols,
        aggregate("surprises.bits", lit(0.0), lambda total, bits: total + bits).alias(
            "surprise"
        ),
        array_max("surprises")["aspect"].alias("most_unusual"),
    )


def _rank_patterns(scored_patterns: DataFrame) -> DataFrame:
    """Replace each pattern's count with its rank, ``place``: 1 plus the number of calls with a higher score."""
    fixed_point_score = F.round(col("surprise") * 1e9).cast("long")
    running_counts = Running("ahead", SUM, col("count"), -fixed_point_score).over_keys(
        scored_patterns, []
    )
    return running_counts.withColumn("place", coalesce("ahead", lit(0)) + 1).drop(
        "ahead", "count"
    )


def rank_anomalous_calls(calls: DataFrame) -> DataFrame:
    """Return each call's 1-based review rank (``place``), ``surprise`` score in bits and ``most_unusual`` feature.

    Calls with equal scores share a rank. Ranks are computed from the pattern counts to avoid sorting the calls.
    """
    features = _categorical_features()
    with_features = calls.withColumns(features)
    patterns = materialize(
        _rank_patterns(_score_patterns(with_features.groupBy(*features).count()))
    )
    ranked_calls = join_lookup(
        with_features, patterns, list(features), spread_by="call_id"
    )
    return ranked_calls.select(
        "place", "call_id", "surprise", "most_unusual", *_OUTPUT_COLUMNS
    )
