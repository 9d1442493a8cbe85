"""Read-only checks for inspecting a store after a load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from ringledger.plans.load import CALLS, INGESTION_LOG, REJECTED_RECORDS
from ringledger.sources.store import Snapshot, Store

PREVIEW_COLUMNS = (
    "call_id",
    "agent_id",
    "call_outcome",
    "duration_bucket",
    "call_hour",
)


def table_row_counts(store: Store) -> DataFrame:
    """Return the name and exact row count of each table in the store."""
    snapshot = store.snapshot()
    if not snapshot.tables():
        raise LookupError(f"There are no tables at {store.location}")
    counts = [
        snapshot.read(table).agg(
            lit(table).alias("table_name"), count("*").alias("row_count")
        )
        for table in snapshot.tables()
    ]
    return reduce(DataFrame.unionByName, counts)


def audit_runs(snapshot: Snapshot, min_run_id: int) -> DataFrame:
    """Return one row with the logged totals and quarantined count from ``min_run_id`` on, plus the total call count."""
    count_cols = ("records_processed", "records_rejected", "records_loaded")
    quarantined = lit(0).cast("long")
    if REJECTED_RECORDS in snapshot.tables():
        quarantined = (
            snapshot.read(REJECTED_RECORDS)
            .filter(col("run_id") >= min_run_id)
            .select(count("*"))
            .scalar()
        )
    runs = snapshot.read(INGESTION_LOG).filter(col("id") >= min_run_id)
    return runs.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols),
        quarantined.alias("quarantined"),
        snapshot.read(CALLS).select(count("*")).scalar().alias("call_rows"),
    )


def preview_rows(calls: DataFrame, num_rows: int = 3) -> DataFrame:
    """Return the preview columns of the calls with the smallest ids, for manually comparing two loads."""
    return calls.select(*PREVIEW_COLUMNS).orderBy("call_id").limit(num_rows)
