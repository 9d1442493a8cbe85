"""Per-customer views, maintained from a stream of stored calls that may arrive out of order."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from ringledger.functions.measures import has_outcome, outcome_count, sums, total_calls
from ringledger.functions.times import to_micros
from ringledger.operators.joins import join_lookup
from ringledger.schema import build_schema
from ringledger.session import cached
from ringledger.sources.store import RowMatch, Snapshot, Store, Update
from ringledger.streaming.runner import stream_into

CALLBACK_CHANGES = "callback_changes"
CALLBACK_CHANGES_SCHEMA = build_schema(
    customer_phone=StringType(),
    requested_at=TimestampNTZType(),
    requests=LongType(),
    reached_at=TimestampNTZType(),
)

CONTACT_SESSIONS = "contact_sessions"
CONTACT_SESSIONS_SCHEMA = build_schema(
    customer_phone=StringType(),
    session_start=TimestampNTZType(),
    last_call_at=TimestampNTZType(),
    total_calls=LongType(),
    connected=LongType(),
)
SESSION_GAP = timedelta(minutes=30)

_PHONE_COLUMN = "customer_phone"


def _callback_events(calls: DataFrame) -> DataFrame:
    """Return a stream with one row per callback request and one summary row per affected phone number.

    Requests set ``requested_at``. Summary rows instead set ``reached_at``, the latest connected call in Spark's state.
    """
    is_request = has_outcome("callback_requested")
    is_connected = has_outcome("connected")
    start_time = col("start_time_ist")
    request_count = lit(1).cast("long")
    requests = calls.filter(is_request).select(
        _PHONE_COLUMN, start_time.alias("requested_at"), request_count.alias("requests")
    )
    by_phone = calls.filter(is_request | is_connected).groupBy(_PHONE_COLUMN)
    last_connected = by_phone.agg(
        F.max(when(is_connected, start_time)).alias("reached_at")
    )
    return requests.unionByName(last_connected, allowMissingColumns=True)


def _filter_open_requests(changes: DataFrame) -> DataFrame:
    """Return callback requests with no later connected call, one row per phone number and request time."""
    requests = changes.dropna(subset="requested_at")
    connections = changes.dropna(subset="reached_at")
    request_counts = requests.groupBy(_PHONE_COLUMN, "requested_at").agg(
        *sums("requests")
    )
    last_connected = connections.groupBy(_PHONE_COLUMN).agg(
        F.max("reached_at").alias("reached_at")
    )
    is_closed = coalesce(col("reached_at") > col("requested_at"), lit(False))
    return (
        join_lookup(
            request_counts, last_connected, [_PHONE_COLUMN], spread_by="requested_at"
        )
        .filter(~is_closed)
        .drop("reached_at")
    )


def get_open_callbacks(store: Store) -> DataFrame:
    """Return the open callbacks tracked by :func:`track_open_callbacks`, including uncompacted changes."""
    by_phone = _filter_open_requests(store.read(CALLBACK_CHANGES)).groupBy(
        _PHONE_COLUMN
    )
    return by_phone.agg(
        F.sum("requests").alias("open_requests"),
        F.min("requested_at").alias("waiting_since"),
        F.max("requested_at").alias("last_request_at"),
    )


def track_open_callbacks(
    store: Store, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track customers who requested a callback and haven't been reached since.

    Each batch only appends to a changelog: new requests, and the latest connected call per affected phone
    number, which also closes late-arriving requests that were already fulfilled. The changelog is compacted
    periodically. Compaction drops closed requests, since they can never be reopened.
    """

    def process_batch(update: Update, changes: DataFrame) -> None:
        update.append(CALLBACK_CHANGES, changes)

    def compact_changelog(update: Update) -> None:
        update.rewrite(
            CALLBACK_CHANGES,
            update.paths(CALLBACK_CHANGES),
            _filter_open_requests(update.read(CALLBACK_CHANGES)),
        )

    table_schemas = {CALLBACK_CHANGES: CALLBACK_CHANGES_SCHEMA}
    return stream_into(
        store,
        "track_open_callbacks",
        _callback_events(calls),
        process_batch,
        table_schemas,
        every,
        compact_changelog,
    )


def _aggregate_calls_by_time_bucket(calls: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate calls by phone number and time bucket of width ``gap``. Each group falls within one session.

    This yields at most one row per phone number and bucket, regardless of call volume.
    """
    start_micros = to_micros(col("start_time_ist"))
    bucket_start = start_micros - pmod(
        start_micros, lit(gap // timedelta(microseconds=1))
    )
    buckets = calls.groupBy(_PHONE_COLUMN, bucket_start.alias("slot")).agg(
        F.min("start_time_ist").alias("session_start"),
        F.max("start_time_ist").alias("last_call_at"),
        total_calls(),
        outcome_count("connected"),
    )
    return buckets.drop("slot")


def _merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each phone number's bucketed calls and sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(_PHONE_COLUMN).orderBy("session_start")
    session_expiry = F.max("last_call_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(gap)
    new_start = when(
        session_expiry.isNull() | (col("session_start") > session_expiry),
        col("session_start"),
    )
    return (
        intervals.withColumn("opening", new_start)
        .withColumn("session_start", F.max("opening").over(window))
        .groupBy(_PHONE_COLUMN, "session_start")
        .agg(
            F.max("last_call_at").alias("last_call_at"),
            *sums("total_calls", "connected")
        )
    )


@contextmanager
def _find_candidate_sessions(
    tables: Snapshot, bursts: DataFrame, gap: timedelta
) -> Iterator[RowMatch]:
    """Yield the stored sessions that new bucketed calls may extend or merge, skipping files of older sessions."""
    time_bounds = bursts.groupBy(_PHONE_COLUMN).agg(
        (F.min("session_start") - lit(gap)).alias("earliest"),
        (F.max("last_call_at") + lit(gap)).alias("latest"),
    )
    is_recent = (
        col("last_call_at") >= bursts.select(F.min("session_start") - lit(gap)).scalar()
    )
    overlaps = (col("last_call_at") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    candidates = (
        tables.read(CONTACT_SESSIONS)
        .filter(is_recent)
        .join(time_bounds, _PHONE_COLUMN)
        .filter(overlaps)
    )
    with cached(candidates.select(_PHONE_COLUMN, "session_start")) as keys_df:
        yield tables.match(CONTACT_SESSIONS, keys_df, among=is_recent)


def track_contact_sessions(
    store: Store,
    calls: DataFrame,
    every: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain ``contact_sessions``: sequences of calls to one phone number that start at most ``gap`` apart.

    A late call can extend a stored session or merge two. Spark's session windows support that only
    until the watermark passes, or by emitting every session in every batch.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        update.create(
            CONTACT_SESSIONS, CONTACT_SESSIONS_SCHEMA, part_by="date(last_call_at)"
        )
        with cached(
            _aggregate_calls_by_time_bucket(batch_df, gap)
        ) as buckets, _find_candidate_sessions(update, buckets, gap) as candidates:
            update.substitute(
                candidates, _merge_sessions(candidates.rows.unionByName(buckets), gap)
            )

    table_schemas = {CONTACT_SESSIONS: CONTACT_SESSIONS_SCHEMA}
    return stream_into(
        store, "track_contact_sessions", calls, process_batch, table_schemas, every
    )
