"""Predict the connect probability of planned calls, and recommend the best hour and language for each customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    exp,
    greatest,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from ringledger.functions.measures import has_outcome
from ringledger.models.effects import AdditiveModel, Factor, Loss
from ringledger.operators.joins import join_lookup
from ringledger.sources.store import Snapshot, Store

# Local start hours of the midday and evening day parts.
DAY_PART_STARTS = (11, 16)

# Logits are clipped to this magnitude so that probabilities are never exactly 0 or 1.
_MAX_LOGIT = 15.0


def _probability(score: Column) -> Column:
    return 1 / (1 + exp(-least(greatest(score, lit(-_MAX_LOGIT)), lit(_MAX_LOGIT))))


_LOG_LOSS = Loss(
    baseline=lambda connected: log((F.sum(connected) + 1) / (F.sum(1 - connected) + 1)),
    residual=lambda connected, score: connected - _probability(score),
    curvature=lambda score: _probability(score) * (1 - _probability(score)),
)

# Each call contributes a curvature of about 1/4, so a shrinkage of 8 gives the prior the weight of 32 calls.
_HOUR = Factor("hour", ["call_hour"], 4)
_ATTEMPT = Factor("attempt", ["language", "retry_flag"], 4)
_AGENT = Factor("agent", ["agent_id"], 8)
_CUSTOMER_LANGUAGE = Factor("customer_language", ["customer_phone", "language"], 4)
_CUSTOMER_DAY_PART = Factor("customer_day_part", ["customer_phone", "day_part"], 3)
_CUSTOMER_HOUR = Factor("customer_hour", ["customer_phone", "call_hour"], 12)

CONNECT_MODEL = AdditiveModel(
    "connect",
    [_HOUR, _ATTEMPT, _AGENT, _CUSTOMER_LANGUAGE, _CUSTOMER_DAY_PART],
    _LOG_LOSS,
)
TIMING_MODEL = AdditiveModel(
    "timing", [*CONNECT_MODEL.factors, _CUSTOMER_HOUR], _LOG_LOSS
)


def _with_day_part(calls: DataFrame) -> DataFrame:
    return calls.withColumn(
        "day_part",
        sum((col("call_hour") >= hour).cast("int") for hour in DAY_PART_STARTS),
    )


def train(store: Store, calls: DataFrame, model: AdditiveModel = CONNECT_MODEL) -> None:
    """Train the model on past calls, using only features known before a call is placed, and save it."""
    model.train(store, _with_day_part(calls), has_outcome("connected").cast("int"))


def with_connect_probability(store: Store, planned_calls: DataFrame) -> DataFrame:
    """Score calls from their ``agent_id``, ``customer_phone``, ``language``, ``retry_flag`` and ``call_hour``."""
    scored_calls = CONNECT_MODEL.score(store.snapshot(), _with_day_part(planned_calls))
    return scored_calls.select(
        *planned_calls.columns, _probability(col("score")).alias("connect_probability")
    )


def _get_customer_effects(snapshot: Snapshot) -> DataFrame:
    """Return each customer's best ``language`` with its effect, and maps of effects by ``day_part`` and ``call_hour``."""

    def collect_effect_map(key_col: str) -> Column:
        entry = when(col(key_col).isNotNull(), struct(key_col, "effect"))
        return map_from_entries(collect_list(entry)).alias(key_col)

    attempt_effects, language_effects, day_part_effects, hour_effects = (
        TIMING_MODEL.effects(snapshot, factor)
        for factor in (_ATTEMPT, _CUSTOMER_LANGUAGE, _CUSTOMER_DAY_PART, _CUSTOMER_HOUR)
    )
    first_attempt_effects = attempt_effects.filter(~col("retry_flag")).select(
        "language", col("effect").alias("usual")
    )
    return (
        join_lookup(
            language_effects,
            first_attempt_effects,
            ["language"],
            spread_by="customer_phone",
        )
        .withColumn("effect", col("effect") + zeroifnull("usual"))
        .unionByName(day_part_effects, allowMissingColumns=True)
        .unionByName(hour_effects, allowMissingColumns=True)
        .groupBy("customer_phone")
        .agg(
            F.max(
                when(col("language").isNotNull(), struct("effect", "language"))
            ).alias("language"),
            collect_effect_map("day_part"),
            collect_effect_map("call_hour"),
        )
    )


def best_time_to_call(store: Store, calls: DataFrame) -> DataFrame:
    """Return the hour and language that maximize each customer's connect probability on an average agent's first attempt.

    Candidates are all hours in which anyone was called and all languages in which that customer was called.
    Effects are additive, so hour and language are chosen independently, with one shuffle of the per-customer effects.
    The timing model is trained on ``calls`` and saved to the store.
    """
    train(store, calls, TIMING_MODEL)
    snapshot = store.snapshot()
    hour_effects = (
        _with_day_part(TIMING_MODEL.effects(snapshot, _HOUR))
        .select(collect_list(struct("*")))
        .scalar()
    )

    def score_hour(hour: Column) -> Column:
        customer_effect = sum(
            zeroifnull(try_element_at(name, hour[name]))
            for name in ("day_part", "call_hour")
        )
        return struct(
            (hour["effect"] + customer_effect).alias("effect"),
            hour["call_hour"].alias("call_hour"),
        )

    score = (
        TIMING_MODEL.baseline(snapshot) + col("hour.effect") + col("language.effect")
    )
    return (
        _get_customer_effects(snapshot)
        .withColumn("hours", hour_effects)
        .withColumn("hour", array_max(transform("hours", score_hour)))
        .select(
            "customer_phone",
            col("hour.call_hour").alias("best_hour"),
            col("language.language").alias("best_language"),
            _probability(score).alias("connect_probability"),
        )
    )
