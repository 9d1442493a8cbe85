"""Streaming metrics: feed quality, hourly call volume, and the five business reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from ringledger.analytics import reports
from ringledger.functions.measures import connect_rate, has_outcome
from ringledger.functions.parsing import parse_timestamp
from ringledger.functions.times import hour_start, utc_clock, utc_to_local
from ringledger.operators.validation import (
    ARRIVAL_ORDER,
    filter_accepted,
    record_error_reason,
)
from ringledger.plans.merge import merge_counts
from ringledger.plans.publish import write_reports
from ringledger.schema import REJECT_REASONS, UNREADABLE, build_schema
from ringledger.session import cached
from ringledger.sources.json_records import MESSAGE_ORDER
from ringledger.sources.store import Store, Update
from ringledger.streaming.ledger import Ledger, check_messages
from ringledger.streaming.runner import stream_into

FEED_QUALITY = "feed_quality"
FEED_QUALITY_SCHEMA = build_schema(
    hour_start_utc=TimestampNTZType(),
    **dict.fromkeys(("messages", "accepted", *REJECT_REASONS, UNREADABLE), LongType()),
)

HOURLY_VOLUME = "hourly_volume"
HOURLY_VOLUME_SCHEMA = build_schema(
    hour_start_ist=TimestampNTZType(),
    language=StringType(),
    total_calls=LongType(),
    connected=LongType(),
)

REPORT_AGGREGATES = "report_tallies"

_QUALITY_LEDGER = Ledger(
    "feed_quality_ledger",
    MESSAGE_ORDER,
    remember=("hour_start_utc",),
    has_redeliveries=True,
)
_VOLUME_LEDGER = Ledger(
    "hourly_volume_ledger",
    ARRIVAL_ORDER,
    remember=("hour_start_ist", "language", "is_connected"),
)


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(when(condition, col("weight")).otherwise(0))


def _merge_count_deltas(
    update: Update, table: str, deltas: DataFrame, group_keys: Sequence[str]
) -> None:
    """Merge count deltas by overwriting the table, which has only a few rows per hour regardless of traffic."""
    update.replace(table, merge_counts(update.read(table), deltas, group_keys))


def monitor_feed_quality(
    store: Store, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_quality``: message counts by UTC arrival hour and validation result."""

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        with cached(batch_df), _QUALITY_LEDGER.judge(update, batch_df) as results:
            reason = col("reason")
            by_hour = results.changes("hour_start_utc").groupBy("hour_start_utc")
            deltas = by_hour.agg(
                F.sum("weight").alias("messages"),
                _sum_weight_where(reason.isNull()).alias("accepted"),
                *(
                    _sum_weight_where(reason == name).alias(name)
                    for name in (*REJECT_REASONS, UNREADABLE)
                ),
            )
            _merge_count_deltas(update, FEED_QUALITY, deltas, ["hour_start_utc"])

    messages_with_hour = check_messages(messages).withColumn(
        "hour_start_utc", hour_start(utc_clock(col("received_at")))
    )
    validated = _QUALITY_LEDGER.with_claims(
        messages_with_hour.select(*_QUALITY_LEDGER.columns)
    )
    return stream_into(
        store,
        "watch_feed_quality",
        validated,
        process_batch,
        {FEED_QUALITY: FEED_QUALITY_SCHEMA},
        every,
    )


def monitor_hourly_volume(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count the accepted calls in a stream of raw records by local start hour and language."""
    group_keys = ["hour_start_ist", "language"]

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        with cached(batch_df), _VOLUME_LEDGER.judge(update, batch_df) as results:
            by_hour = filter_accepted(
                results.changes(*group_keys, "is_connected")
            ).groupBy(*group_keys)
            deltas = by_hour.agg(
                F.sum("weight").alias("total_calls"),
                _sum_weight_where(col("is_connected")).alias("connected"),
            )
            _merge_count_deltas(update, HOURLY_VOLUME, deltas, group_keys)

    entries = records.select(
        "ingest_seq",
        "call_id",
        record_error_reason().alias("reason"),
        hour_start(utc_to_local(parse_timestamp(col("start_time")))).alias(
            "hour_start_ist"
        ),
        "language",
        has_outcome("connected").alias("is_connected"),
    )
    validated = _VOLUME_LEDGER.with_claims(entries)
    return stream_into(
        store,
        "watch_hourly_volume",
        validated,
        process_batch,
        {HOURLY_VOLUME: HOURLY_VOLUME_SCHEMA},
        every,
    )


def get_hourly_volume(store: Store) -> DataFrame:
    """Return the current counts from :func:`monitor_hourly_volume`, with connect rates."""
    return (
        store.read(HOURLY_VOLUME)
        .filter(col("total_calls") > 0)
        .select("*", connect_rate())
    )


def publish_streaming_reports(
    calls: DataFrame, output_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Republish the five reports after each micro-batch of stored calls.

    Spark's state holds aggregates for every hour and agent, not just the reported ones, so an entry that
    drops out of a top-N ranking can re-enter with its full counts. Each batch emits only the changed
    aggregates. They are upserted into a small table in the checkpoint directory, which the reports are built from.
    """

    def process_batch(update: Update, changed_metrics: DataFrame) -> None:
        with cached(changed_metrics):
            merged_metrics = update.replace(
                REPORT_AGGREGATES,
                reports.upsert_metrics(update.read(REPORT_AGGREGATES), changed_metrics),
            )
        write_reports(merged_metrics, output_dir)

    store = Store(calls.sparkSession, checkpoint_dir)
    metrics = reports.aggregate_call_metrics(calls)
    return stream_into(
        store,
        "keep_reports_current",
        metrics,
        process_batch,
        {REPORT_AGGREGATES: metrics.schema},
        every,
    )
