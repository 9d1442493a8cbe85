"""Maintain SCD Type 2 history: every version of a call that was ever current, with its validity interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from ringledger.functions.times import to_micros
from ringledger.operators.enrichment import enrich
from ringledger.operators.joins import join_lookup, prefilter_by_keys
from ringledger.operators.ordering import MAX, MIN, SUM, Running
from ringledger.operators.validation import (
    to_string_fields,
    record_error_reason,
    filter_well_formed,
)
from ringledger.plans.load import CALLS, ensure_tables
from ringledger.plans.merge import log_merge
from ringledger.schema import CALL_COLUMNS, RECORD_FIELDS
from ringledger.session import RowCounts, materialize
from ringledger.sources.store import Store, Update

CALL_VERSIONS = "call_versions"

_ARRIVAL_COLUMNS = ("ingest_seq", "received_at")


def _to_version_rows(
    calls: DataFrame,
    version_no: Column,
    valid_from: Column,
    valid_to: Column,
    is_current: Column,
) -> DataFrame:
    return calls.select(
        "call_id",
        version_no.cast("long").alias("version_no"),
        valid_from.cast("timestamp").alias("valid_from"),
        valid_to.cast("timestamp").alias("valid_to"),
        is_current.alias("is_current"),
        *CALL_COLUMNS[1:],
    )


def _join_current_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich well-formed records into calls, dropping those that don't start later than the current version.

    ``has_current`` marks calls with a current version; ``is_alone`` marks new calls with only one record in the
    batch. Both are derived from the ids, so the lookup only needs to contain calls with multiple versions.
    """
    start = col("start_time_ist")
    id_counts = materialize(records.groupBy("call_id").count())
    current = history.filter("is_current").select(
        "call_id", "is_current", start.alias("current_start")
    )
    (current,) = prefilter_by_keys(id_counts.select("call_id"), current)
    multi_version = (
        id_counts.join(current, "call_id", "left")
        .filter(col("is_current") | (col("count") > 1))
        .select(
            "call_id", "current_start", isnotnull("is_current").alias("has_current")
        )
    )
    joined = join_lookup(
        records.select(*_ARRIVAL_COLUMNS, *RECORD_FIELDS),
        materialize(multi_version),
        ["call_id"],
        "ingest_seq",
    )
    incoming = enrich(
        filter_well_formed(joined),
        keep=[*_ARRIVAL_COLUMNS, "current_start", "has_current"],
    )
    return incoming.filter(
        isnull("current_start") | (start > col("current_start"))
    ).select(
        *CALL_COLUMNS,
        "ingest_seq",
        col("received_at").alias("valid_from"),
        "has_current",
        (isnull("has_current") & isnotnull("ingest_seq")).alias("is_alone"),
    )


def _filter_effective_records(incoming: DataFrame) -> DataFrame:
    """Return the records that start later than every previously ingested record of the same call."""
    start = col("start_time_ist")
    with_prior_max = Running(
        "earlier_start", MAX, start, col("ingest_seq")
    ).over_skewed_keys(incoming, ["call_id"])
    effective = with_prior_max.filter(coalesce(start > col("earlier_start"), lit(True)))
    return effective.select(*CALL_COLUMNS, "valid_from", "has_current")


def _chain_versions(versions: DataFrame) -> DataFrame:
    """Continue each call's version numbering and set ``valid_to`` to the next version's ``valid_from``.

    Start times must increase from one version to the next.
    """
    start = to_micros(col("start_time_ist"))
    version_no = Running(
        "number", SUM, coalesce("version_no", lit(1)), start, inclusive=True
    )
    next_version = Running(
        "following", MIN, struct("start_time_ist", "valid_from"), -start
    )
    chained = version_no.over_skewed_keys(versions, ["call_id"], then=next_version)
    return _to_version_rows(
        chained,
        col("number"),
        col("valid_from"),
        col("following.valid_from"),
        isnull("following"),
    )


def _add_versions(update: Update, records: DataFrame) -> int:
    """Insert effective records as new versions, close the versions they supersede, and return the number added.

    Calls with a single version need no comparison or chaining, so they skip those shuffles and sorts.
    """
    single_counts = RowCounts(added=col("is_alone"))
    multi_counts = RowCounts(added=lit(True))
    incoming = materialize(
        single_counts.watch(_join_current_versions(records, update.read(CALL_VERSIONS)))
    )
    single_versions = _to_version_rows(
        incoming.filter("is_alone"), lit(1), col("valid_from"), lit(None), lit(True)
    )

    added = materialize(
        multi_counts.watch(
            _filter_effective_records(materialize(incoming.filter(~col("is_alone"))))
        )
    )
    superseded_keys = (
        added.filter("has_current")
        .select("call_id", lit(True).alias("is_current"))
        .distinct()
    )
    superseded = update.match(CALL_VERSIONS, materialize(superseded_keys))
    chained = _chain_versions(
        materialize(
            superseded.rows.unionByName(
                added.drop("has_current"), allowMissingColumns=True
            )
        )
    )
    update.substitute(superseded, single_versions.unionByName(chained))
    return single_counts.get()["added"] + multi_counts.get()["added"]


def update_version_history(store: Store, records: DataFrame) -> None:
    """Apply a raw batch to ``call_versions``, initializing it from the stored calls if needed, and log the run.

    A record is valid from the time it was received, provided it starts later than every previous version. Reruns
    therefore add no versions, and the current versions match the result of a merge. Records that are not
    well-formed go to the rejects table. Only date partitions with newly closed versions are rewritten.
    """
    records = to_string_fields(records)
    with store.update() as update:
        ensure_tables(update)
        if CALL_VERSIONS not in update.tables():
            initial_versions = _to_version_rows(
                update.read(CALLS), lit(1), lit(None), lit(None), lit(True)
            )
            update.create(CALL_VERSIONS, initial_versions.schema, part_by="call_date")
            update.append(CALL_VERSIONS, initial_versions)
        log_merge(
            update,
            records.withColumn("reason", record_error_reason()),
            _add_versions(update, records),
        )
