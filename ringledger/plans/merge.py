"""Merge a batch into the store: upsert corrected calls and update summaries incrementally."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from ringledger.analytics import reports
from ringledger.functions.measures import sums
from ringledger.operators.enrichment import enrich_latest
from ringledger.operators.joins import prefilter_by_keys
from ringledger.operators.validation import (
    ARRIVAL_ORDER,
    to_string_fields,
    record_error_reason,
    filter_rejected,
    filter_well_formed,
)
from ringledger.plans import load
from ringledger.plans.load import (
    CALLS,
    REJECTED_RECORDS,
    LoadSummary,
    add_calls,
    ensure_tables,
)
from ringledger.schema import CALL_COLUMNS
from ringledger.session import RowCounts, cached, materialize_temporarily
from ringledger.sources.store import FOLDER_COLUMN, Store, Update

DAILY_VOLUME = "daily_volume"
MERGE_ACTIONS = "merge_actions"

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def select_upsert_rows(
    records: DataFrame,
    calls: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    origins: DataFrame | None = None,
) -> DataFrame:
    """Return the batch's latest versions that are new or start later than the stored call, with ``merge_action``.

    On equal start times the stored call is kept, unless the lineage in ``origins`` (``call_id``, ``start_time_ist``
    and the ``order`` columns) shows that its source record sorts after the incoming one.
    ``has_origin`` indicates whether the replaced call appears in ``origins``.
    """
    version_key = ["call_id", "start_time_ist"]
    start = col("start_time_ist")
    stored_start = col("_stored_start")
    stored = calls.select(*version_key)
    should_update = start > stored_start
    if origins is not None:
        stored = stored.join(
            origins.groupBy(*version_key).agg(F.min(struct(*order)).alias("_origin")),
            version_key,
            "left",
        )
        should_update |= (start == stored_start) & (struct(*order) < col("_origin"))

    incoming = enrich_latest(filter_well_formed(records), order, for_join=True)
    action = when(stored_start.isNull(), INSERTED).when(should_update, UPDATED)
    joined = incoming.join(
        stored.withColumnRenamed("start_time_ist", "_stored_start"), "call_id", "left"
    )
    has_origin = lit(False) if origins is None else col("_origin").isNotNull()
    upserts = joined.filter(action.isNotNull())
    return upserts.select(
        *incoming.columns, action.alias("merge_action"), has_origin.alias("has_origin")
    )


def log_merge(update: Update, checked: DataFrame, records_loaded: int) -> None:
    """Log a merge run and append records with a non-null ``reason`` to the rejects table under its run id."""
    run_id = load.next_run_id(update)
    counts = RowCounts(rejects=isnotnull("reason"), offered=isnull("reason"))
    update.append(
        REJECTED_RECORDS,
        load.with_run_id(filter_rejected(counts.watch(checked)), run_id),
    )
    totals = counts.get()
    load.log_run(
        update,
        run_id,
        totals["rejects"],
        records_loaded,
        passed_over=totals["offered"] - records_loaded,
    )


def write_upsert_rows(
    update: Update,
    checked: DataFrame,
    upserts: DataFrame,
    located: DataFrame | None = None,
) -> None:
    """Upsert the output of :func:`select_upsert_rows` into the calls table and log the run.

    Only date partitions with superseded rows are rewritten; these rows are looked up in ``located``, if given.
    Calls with ``has_origin`` set were already counted as loaded and are not counted again.
    """
    loaded_count = upserts.filter(~col("has_origin")).count()
    superseded = update.match(
        CALLS,
        upserts.filter(col("merge_action") == UPDATED).select("call_id"),
        located=located,
    )
    update.substitute(superseded, upserts.select(*CALL_COLUMNS))
    log_merge(update, checked, loaded_count)


@contextmanager
def merge_batch(
    update: Update,
    checked: DataFrame,
    order: Sequence[str],
    origins: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Merge and log records with row-level errors marked in ``reason``. Yield the :func:`select_upsert_rows` output.

    If the batch is small enough to prefilter the stored calls, the matches are materialized with their folders.
    A single scan of the stored ids then serves both to compare versions and to find the folders to rewrite.
    """
    ensure_tables(update)
    batch_ids = checked.select("call_id")
    calls = update.locate(CALLS).select("call_id", "start_time_ist", FOLDER_COLUMN)
    if origins is None:
        (prefiltered,) = prefilter_by_keys(batch_ids, calls)
    else:
        prefiltered, origins = prefilter_by_keys(batch_ids, calls, origins)
    with (
        (
            nullcontext(calls)
            if prefiltered is calls
            else materialize_temporarily(prefiltered)
        ) as target_calls,
        cached(select_upsert_rows(checked, target_calls, order, origins)) as upserts,
    ):
        write_upsert_rows(update, checked, upserts, located=target_calls)
        yield upserts


def upsert_latest(
    store: Store, records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> None:
    """Upsert new and corrected records into the calls table, keeping the version with the latest start time.

    The run is logged, and records that are not well-formed go to the rejects table. The
    ``merge_actions`` table lists the calls that this merge inserted or updated.
    """
    checked = to_string_fields(records).withColumn("reason", record_error_reason())
    with store.update() as update, merge_batch(update, checked, order) as upserts:
        update.replace(MERGE_ACTIONS, upserts.select("call_id", "merge_action"))


def calls_with_merge_action(store: Store) -> DataFrame:
    """Return all calls with their ``merge_action`` from the latest merge."""
    snapshot = store.snapshot()
    return (
        snapshot.read(CALLS)
        .join(snapshot.read(MERGE_ACTIONS), "call_id", "left")
        .fillna({"merge_action": KEPT})
    )


def merge_counts(
    summary: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add deltas to a summary's counts by key, inserting rows for new keys."""
    count_cols = [name for name in deltas.columns if name not in keys]
    return summary.unionByName(deltas).groupBy(*keys).agg(*sums(*count_cols))


def _compute_daily_volume(calls: DataFrame, are_new: bool) -> DataFrame:
    volume = reports.call_volume_by_date(reports.compute_call_metrics(calls))
    return volume.withColumn("added_calls", col("total_calls") * int(are_new))


def rebuild_daily_volume(store: Store) -> None:
    """Recompute the daily volume from all stored calls. Run this initially and after another job modifies them."""
    with store.update() as update:
        ensure_tables(update)
        update.replace(
            DAILY_VOLUME, _compute_daily_volume(update.read(CALLS), are_new=False)
        )


def append_with_daily_volume(
    store: Store, records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> LoadSummary:
    """Append a batch and update the daily volume incrementally, without recounting existing calls.

    Calls and counts are committed atomically, so a rerun rejects the ids as duplicates and never double-counts.
    """
    with store.update() as update:
        prior_volume = update.read(DAILY_VOLUME).withColumn("added_calls", lit(0))
        summary, added = add_calls(update, records, order)
        update.replace(
            DAILY_VOLUME,
            merge_counts(
                prior_volume, _compute_daily_volume(added, are_new=True), ["call_date"]
            ),
        )
        return summary
