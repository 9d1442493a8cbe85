"""Streaming ingestion into the calls table from a message feed, an input directory, or a stream of corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampNTZType

from ringledger.operators.enrichment import to_records
from ringledger.operators.validation import (
    ARRIVAL_ORDER,
    filter_accepted,
    to_string_fields,
    record_error_reason,
    filter_rejected,
)
from ringledger.plans import load
from ringledger.plans.merge import merge_counts, merge_batch
from ringledger.schema import DUPLICATE, build_schema
from ringledger.session import cached, run_concurrently
from ringledger.sources import json_records
from ringledger.sources.store import Store, Update
from ringledger.streaming.ledger import (
    Ledger,
    ValidationResults,
    check_messages,
    mark_as_duplicates,
)
from ringledger.streaming.runner import stream_into

FILE_AUDIT = "file_audit"
FILE_AUDIT_SCHEMA = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    is_readable=BooleanType(),
    records_processed=LongType(),
    records_rejected=LongType(),
    records_loaded=LongType(),
)

_UNREADABLE_FILES_SCHEMA = build_schema(
    file_id=LongType(), file_name=StringType(), body=StringType(), run_id=LongType()
)
_FEED_LEDGER = Ledger(
    "feed_ledger",
    json_records.MESSAGE_ORDER,
    ("received_at", "payload"),
    has_redeliveries=True,
)
_FILE_LEDGER = Ledger("file_ledger", json_records.FILE_ORDER)
_AUDIT_KEYS = (*json_records.FILE_COLUMNS, "is_readable")


def _get_external_call_ids(update: Update, ledger: Ledger) -> DataFrame | None:
    """Return the IDs of calls stored by other jobs, if any. They are recomputed only after another job has run."""
    load.ensure_tables(update)
    table = f"{ledger.table}_foreign_ids"
    run_id = load.next_run_id(update)
    if update.stream_marks.get(table) != run_id - 1 and (
        update.paths(load.CALLS) or table in update.tables()
    ):
        call_ids = update.read(load.CALLS).select("call_id")
        if ledger.table in update.tables():
            call_ids = call_ids.join(
                filter_accepted(update.read(ledger.table)), "call_id", "left_anti"
            )
        update.replace(table, call_ids)
    update.stream_marks[table] = run_id
    return update.read(table) if table in update.tables() else None


def _rebuild_superseded_records(entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Rebuild feed records from ledger payloads, since a feed can't be replayed, and file records from stored calls."""
    if "payload" in entries.columns:
        return json_records.parse_messages(entries.drop("call_id")).drop("is_readable")
    return to_string_fields(to_records(calls)).join(entries, "call_id")


def _reject_superseded_records(
    update: Update, superseded: DataFrame, order_columns: Sequence[str]
) -> int:
    """Reject superseded records as duplicates. Return the number deleted from the calls table."""
    mark_as_duplicates(
        update,
        load.REJECTED_RECORDS,
        filter_rejected(superseded).select(*order_columns),
    )
    previously_accepted = filter_accepted(superseded)
    matched_calls = update.match(load.CALLS, previously_accepted.select("call_id"))
    update.substitute(matched_calls, None)
    records = _rebuild_superseded_records(previously_accepted, matched_calls.rows)
    rejects = load.with_run_id(
        records.withColumn("reason", lit(DUPLICATE)), load.next_run_id(update)
    )
    return update.append(load.REJECTED_RECORDS, rejects).count()


def _write_validation_results(
    update: Update, results: ValidationResults, order_columns: Sequence[str]
) -> None:
    """Write a batch's calls and rejected records, and log net counts so the log reconciles with the tables."""
    deleted_count = (
        0
        if results.overturned is None
        else _reject_superseded_records(update, results.overturned, order_columns)
    )
    summary, _ = load.write_batch(update, results.arrivals, update.append)
    load.log_run(
        update,
        summary.run_id,
        summary.records_rejected + deleted_count,
        summary.records_accepted - deleted_count,
    )


def load_feed(
    store: Store, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of JSON messages, keeping only the first well-formed message for each call.

    Redeliveries are ignored. Unreadable and invalid messages go to the rejected records table with their payload.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        with cached(batch_df), _FEED_LEDGER.judge(
            update, batch_df, _get_external_call_ids(update, _FEED_LEDGER)
        ) as results:
            _write_validation_results(update, results, _FEED_LEDGER.order)

    validated = _FEED_LEDGER.with_claims(check_messages(messages))
    return stream_into(
        store, "load_feed", validated, process_batch, load.CORE_TABLES, every
    )


def _audit_files(
    update: Update, batch_files: DataFrame, results: ValidationResults
) -> None:
    """Add an audit row for each file in the batch, and update the counts of files with superseded records."""
    weight = col("weight")
    is_loaded = col("reason").isNull()
    record_deltas = results.changes(*json_records.FILE_COLUMNS).withColumn(
        "is_readable", lit(True)
    )
    file_placeholders = batch_files.select(*_AUDIT_KEYS, lit(0).alias("weight"))
    counts = (
        record_deltas.unionByName(file_placeholders, allowMissingColumns=True)
        .groupBy(*_AUDIT_KEYS)
        .agg(
            F.sum(weight).alias("records_processed"),
            F.sum(when(is_loaded, 0).otherwise(weight)).alias("records_rejected"),
            F.sum(when(is_loaded, weight).otherwise(0)).alias("records_loaded"),
        )
    )
    if results.overturned is None:
        update.append(FILE_AUDIT, counts)
    else:
        existing_audit = update.match(
            FILE_AUDIT, results.overturned.select("file_name").distinct()
        )
        update.substitute(
            existing_audit, merge_counts(existing_audit.rows, counts, _AUDIT_KEYS)
        )


def load_arriving_files(
    store: Store,
    input_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load JSON array files as they arrive in a directory, writing one row per file to ``file_audit``.

    Producers must move complete files into the directory; each file is read once, when it first appears.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        existing_ids = _get_external_call_ids(update, _FILE_LEDGER)
        run_id = load.next_run_id(update)
        empty_files = json_records.list_empty_deliveries(store.spark, input_dir)
        new_empty_files = empty_files.join(
            update.read(load.UNREADABLE_FILES), "file_name", "left_anti"
        )
        unreadable_files = (
            json_records.select_unreadable_files(batch_df)
            .unionByName(new_empty_files)
            .hint("rebalance")
        )

        def quarantine_and_audit_files(results: ValidationResults) -> None:
            quarantined = update.append(
                load.UNREADABLE_FILES, load.with_run_id(unreadable_files, run_id)
            )
            readable_files = batch_df.filter(
                col("is_readable") & (coalesce("record_no", lit(0)) == 0)
            )
            batch_files = readable_files.select(*_AUDIT_KEYS).union(
                quarantined.select(*json_records.FILE_COLUMNS, lit(False))
            )
            _audit_files(update, batch_files, results)

        with cached(batch_df), _FILE_LEDGER.judge(
            update, json_records.select_delivered_records(batch_df), existing_ids
        ) as results:
            run_concurrently(
                store.spark,
                lambda: _write_validation_results(update, results, _FILE_LEDGER.order),
                lambda: quarantine_and_audit_files(results),
            )

    parsed = json_records.parse_deliveries(
        json_records.stream_deliveries(store.spark, input_dir, files_per_batch)
    )
    validated = _FILE_LEDGER.with_claims(
        parsed.withColumn("reason", record_error_reason())
    )
    table_schemas = {
        **load.CORE_TABLES,
        FILE_AUDIT: FILE_AUDIT_SCHEMA,
        load.UNREADABLE_FILES: _UNREADABLE_FILES_SCHEMA,
    }
    return stream_into(
        store, "load_arriving_files", validated, process_batch, table_schemas, every
    )


def _start_upsert_stream(
    store: Store,
    name: str,
    validated: DataFrame,
    order_columns: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Start an upsert stream. Tracking each written version's position keeps tie-breaks and counts order-independent."""
    lineage_table = f"{name}_origins"
    lineage_schema = build_schema(
        call_id=StringType(),
        start_time_ist=TimestampNTZType(),
        **dict.fromkeys(order_columns, LongType()),
    )

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        with cached(batch_df), merge_batch(
            update, batch_df, order_columns, update.read(lineage_table)
        ) as upserted:
            update.append(lineage_table, upserted.select(*lineage_schema.names))

    return stream_into(
        store,
        name,
        validated,
        process_batch,
        {**load.CORE_TABLES, lineage_table: lineage_schema},
        every,
    )


def upsert_records(
    store: Store, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of new and corrected raw records, keeping the version of each call with the latest start time.

    Every batch is logged, and malformed records go to the rejected records table. A call counts as loaded
    only the first time the stream inserts or updates it.
    """
    return _start_upsert_stream(
        store,
        "upsert_records",
        records.withColumn("reason", record_error_reason()),
        ARRIVAL_ORDER,
        every,
    )


def upsert_feed(
    store: Store, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Like :func:`upsert_records`, for JSON messages. Redeliveries are ignored, and rejects keep their payload."""
    validated = check_messages(json_records.deduplicate_messages(messages))
    return _start_upsert_stream(
        store, "upsert_feed", validated, json_records.MESSAGE_ORDER, every
    )
