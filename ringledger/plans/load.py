"""Load a batch of records: validate it, write its calls and rejects, and log the run.

Each job is a single atomic update of the store. Its calls, rejects and log row are committed
together on success; nothing is committed on failure.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from ringledger.operators.dedup import require_unique
from ringledger.operators.enrichment import DURATION_BUCKETS, enrich
from ringledger.operators.validation import (
    ARRIVAL_ORDER,
    filter_accepted,
    to_string_fields,
    filter_rejected,
    validate,
)
from ringledger.schema import (
    CALLS_SCHEMA,
    INGESTION_LOG_SCHEMA,
    REJECT_REASONS,
    UNREADABLE,
)
from ringledger.session import RowCounts, cached, run_concurrently
from ringledger.sources import json_records
from ringledger.sources.store import Snapshot, Store, Update

CALLS = "calls"
INGESTION_LOG = "ingestion_log"
REJECTED_RECORDS = "rejected_records"
UNREADABLE_FILES = "unreadable_files"

CORE_TABLES = {CALLS: CALLS_SCHEMA, INGESTION_LOG: INGESTION_LOG_SCHEMA}

TableWriter = Callable[[str, DataFrame, RowCounts], DataFrame]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Metrics for one load run, collected during the write."""

    run_id: int
    calls_by_bucket: dict[str, int]
    rejects_by_reason: dict[str, int]
    amounts_imputed: int

    @property
    def records_accepted(self) -> int:
        return sum(self.calls_by_bucket.values())

    @property
    def records_rejected(self) -> int:
        return sum(self.rejects_by_reason.values())

    @property
    def records_read(self) -> int:
        return self.records_accepted + self.records_rejected

    def __str__(self) -> str:
        def format_counts(counts: dict[str, int]) -> list[str]:
            return [
                f"  {name}: {counts[name]}"
                for name in sorted(counts, key=counts.get, reverse=True)
            ]

        lines = [
            f"run {self.run_id}",
            f"read: {self.records_read}",
            f"accepted: {self.records_accepted}",
            *format_counts(self.calls_by_bucket),
            f"rejected: {self.records_rejected}",
            *format_counts(self.rejects_by_reason),
            f"amounts imputed: {self.amounts_imputed}",
        ]
        return "\n".join(lines)


def ensure_tables(update: Update) -> None:
    """Create the calls table and ingestion log if missing. Calls are partitioned by date to limit merge rewrites."""
    update.create(CALLS, CALLS_SCHEMA, part_by="call_date")
    update.create(INGESTION_LOG, INGESTION_LOG_SCHEMA)


def create_store(store: Store) -> None:
    """Ensure that the store has a calls table and an ingestion log. No-op if both exist."""
    store.require(CORE_TABLES)


def next_run_id(snapshot: Snapshot) -> int:
    """Return the highest run id plus one. If concurrent jobs get the same id, only one can commit."""
    return (snapshot.read(INGESTION_LOG).agg(F.max("id")).collect()[0][0] or 0) + 1


def with_run_id(df: DataFrame, run_id: int) -> DataFrame:
    """Tag quarantined rows with the id of the run that processed them."""
    return df.withColumn("run_id", lit(run_id).cast("long"))


def log_run(
    update: Update,
    run_id: int,
    records_rejected: int,
    records_loaded: int,
    passed_over: int = 0,
) -> None:
    """Append a run's counts and the current time to the log. ``passed_over`` counts versions skipped by a merge."""
    values = {
        "id": lit(run_id),
        "run_timestamp": current_timestamp(),
        "records_processed": lit(records_rejected + records_loaded + passed_over),
        "records_rejected": lit(records_rejected),
        "records_loaded": lit(records_loaded),
    }
    columns = [
        values[field.name].cast(field.dataType).alias(field.name)
        for field in INGESTION_LOG_SCHEMA
    ]
    update.append(
        INGESTION_LOG, update.store.spark.range(1, numPartitions=1).select(*columns)
    )


def _conditions_by_value(column: str, values: Sequence[str]) -> dict[str, Column]:
    return {value: col(column) == value for value in values}


def _nonzero_counts(counts: RowCounts) -> dict[str, int]:
    return {name: count for name, count in counts.get().items() if count}


def write_batch(
    update: Update, validated: DataFrame, write_calls: TableWriter
) -> tuple[LoadSummary, DataFrame]:
    """Write validated records as calls and rejects. Return the load summary and the written calls.

    Raises:
        RepeatedKeyError: the calls contain duplicate ids.
    """
    spark = validated.sparkSession
    call_counts = RowCounts(
        imputed=col("is_amount_imputed"),
        **_conditions_by_value("duration_bucket", DURATION_BUCKETS),
    )
    reject_counts = RowCounts(
        **_conditions_by_value("reason", (*REJECT_REASONS, UNREADABLE))
    )
    run_id, calls = run_concurrently(
        spark,
        lambda: next_run_id(update),
        lambda: write_calls(CALLS, enrich(filter_accepted(validated)), call_counts),
    )
    rejects = with_run_id(filter_rejected(validated), run_id)
    run_concurrently(
        spark,
        lambda: update.append(REJECTED_RECORDS, rejects, reject_counts),
        lambda: require_unique(calls),
    )
    calls_by_bucket = _nonzero_counts(call_counts)
    imputed_count = calls_by_bucket.pop("imputed", 0)
    return (
        LoadSummary(
            run_id, calls_by_bucket, _nonzero_counts(reject_counts), imputed_count
        ),
        calls,
    )


def _load(
    update: Update, validated: DataFrame, write_calls: TableWriter
) -> tuple[LoadSummary, DataFrame]:
    with cached(validated):
        summary, calls = write_batch(update, validated, write_calls)
    log_run(update, summary.run_id, summary.records_rejected, summary.records_accepted)
    _log.info("Loading into %s: %r", update.store.location, summary)
    return summary, calls


def replace_calls(
    update: Update, records: DataFrame, order: Sequence[str]
) -> tuple[LoadSummary, DataFrame]:
    """Perform a :func:`full_refresh` within an existing update. Return the summary and the new calls."""
    ensure_tables(update)
    return _load(update, validate(to_string_fields(records), order), update.replace)


def add_calls(
    update: Update, records: DataFrame, order: Sequence[str]
) -> tuple[LoadSummary, DataFrame]:
    """Perform an :func:`append_batch` within an existing update. Return the summary and the appended calls."""
    ensure_tables(update)
    return _load(
        update,
        validate(to_string_fields(records), order, taken=update.read(CALLS)),
        update.append,
    )


def full_refresh(
    store: Store, records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> LoadSummary:
    """Overwrite the calls table with a batch. A rerun changes only the log and the rejects."""
    with store.update() as update:
        return replace_calls(update, records, order)[0]


def append_batch(
    store: Store, records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> LoadSummary:
    """Append a batch to the calls table. Existing ids are rejected as duplicates, so a rerun adds no calls."""
    with store.update() as update:
        return add_calls(update, records, order)[0]


def load_files(store: Store, input_folder: str, *, append: bool = False) -> LoadSummary:
    """Load a folder of JSON array files as one batch, quarantining unreadable files."""
    records, unreadable = json_records.read_folder(store.spark, input_folder)
    with store.update() as update:
        ensure_tables(update)
        quarantined_files = with_run_id(unreadable, next_run_id(update))
        (summary, _), _ = run_concurrently(
            store.spark,
            lambda: (add_calls if append else replace_calls)(
                update, records, json_records.FILE_ORDER
            ),
            lambda: update.append(UNREADABLE_FILES, quarantined_files),
        )
        return summary


def load_unvalidated(store: Store, table: str, df: DataFrame) -> None:
    """Overwrite a table with externally prepared rows, checking only that their call ids are unique.

    Raises:
        RepeatedKeyError: the rows contain duplicate ids. The table is left unchanged.
    """
    require_unique(df)
    with store.update() as update:
        update.replace(table, df)
