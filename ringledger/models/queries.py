"""Queries that train and apply the models on a dataset's stored calls."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.functions.measures import has_outcome
from ringledger.models import (
    agent_effects,
    amounts,
    anomalies,
    connecting,
    forecast,
    segments,
)
from ringledger.models.effects import is_recent
from ringledger.plans.queries import create_empty_store
from ringledger.sources.tables import stored_calls

# Number of most recent call dates held out of training, to evaluate models on unseen data.
HOLDOUT_DAYS = 14


def connect_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the connect probability of each holdout call with a model trained on earlier calls."""
    calls = stored_calls(spark, data_dir)
    store = create_empty_store(spark)
    is_holdout = is_recent(calls, HOLDOUT_DAYS)
    connecting.train(store, calls.filter(~is_holdout))
    scored = connecting.with_connect_probability(store, calls.filter(is_holdout))
    return scored.select(
        "call_id", has_outcome("connected").alias("is_connected"), "connect_probability"
    )


def best_time_to_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local hour and language with the highest connect probability for each customer."""
    return connecting.best_time_to_call(
        create_empty_store(spark), stored_calls(spark, data_dir)
    )


def impute_amounts_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's amount, imputing missing values with a model trained on pre-holdout calls."""
    calls = stored_calls(spark, data_dir)
    store = create_empty_store(spark)
    amounts.train(store, calls.filter(~is_recent(calls, HOLDOUT_DAYS)))
    estimated = amounts.with_estimated_amounts(store, calls)
    return estimated.select(
        "call_id", "is_amount_imputed", "predicted_amount", "amount_filled"
    )


def agent_adjusted_connect_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's connect share, adjusted for customer reachability."""
    return agent_effects.adjusted_connect_share(stored_calls(spark, data_dir))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last stored week's hourly volume per language with a forecast from the preceding weeks."""
    return forecast.backtest_last_week(stored_calls(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by how they respond to calls."""
    return segments.customer_segments(stored_calls(spark, data_dir))


def unusual_call_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most anomalous calls for review, based on time, duration, outcome, disposition code and amount."""
    return anomalies.rank_anomalous_calls(stored_calls(spark, data_dir))
