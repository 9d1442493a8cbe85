"""Store maintenance: compact small files to keep reads fast, and find or vacuum unreferenced data."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, regexp_replace

from ringledger.sources import files
from ringledger.sources.store import PARTITION_COLUMN, Store, Update

SMALL_FILE_BYTES = 16 * 2**20


def compact_small_files(
    update: Update, threshold_bytes: int = SMALL_FILE_BYTES
) -> None:
    """Compact folders of small files wherever a table or partition has more than one. Other folders are not read."""
    for table in update.tables():
        table_paths = set(update.paths(table))
        if len(table_paths) < 2:
            continue
        data_files = update.store.spark.read.format("binaryFile").load(
            update.paths(table)
        )
        folder_stats = data_files.groupBy(regexp_replace("path", "/[^/]*$", "")).agg(
            F.sum("length"), avg("length")
        )
        candidate_sizes = {
            folder: size
            for folder, size, mean in folder_stats.collect()
            if mean < threshold_bytes and folder in table_paths
        }
        by_partition = defaultdict(list)
        for folder in candidate_sizes:
            by_partition[folder.partition(f"/{PARTITION_COLUMN}=")[2]].append(folder)
        if to_compact := [
            folder
            for folders in by_partition.values()
            if len(folders) > 1
            for folder in folders
        ]:
            num_files = (
                sum(map(candidate_sizes.get, to_compact)) // (8 * threshold_bytes) + 1
            )
            update.rewrite(
                table, to_compact, update.read(table, to_compact).coalesce(num_files)
            )


def compact(store: Store) -> None:
    """Compact small files in all tables without changing any rows."""
    with store.update() as update:
        compact_small_files(update)


def _paths_in_use(store: Store) -> set[str]:
    snapshot = store.snapshot()
    return {path for table in snapshot.tables() for path in snapshot.paths(table)}


def vacuum(store: Store) -> list[str]:
    """Delete folders committed by this ``Store`` instance that are no longer referenced, and return their paths.

    Call this only when no reader is using an older snapshot. It never deletes adopted external data, in-progress
    writes or folders written by other processes; use :func:`list_unreferenced_folders` to find the latter.
    """
    committed = set(store.written)
    unreferenced = sorted(committed - _paths_in_use(store))
    for folder in unreferenced:
        files.remove_own_folder(store.spark, folder)
        store.written.discard(folder)
    return unreferenced


def read_rows_on_disk(store: Store, table: str) -> DataFrame:
    """Read all of a table's files inside the store, including unreferenced ones, to estimate reclaimable space."""
    snapshot = store.snapshot()
    folder = f"{store.location}/{table}"
    if not files.exists(store.spark, folder):
        return snapshot.read(table, [])
    return store.spark.read.schema(snapshot.schema(table)).parquet(
        folder, recursiveFileLookup=True
    )


def list_unreferenced_folders(store: Store) -> list[str]:
    """List the store's folders that no table references: superseded data and output of aborted jobs.

    The result includes in-progress writes and folders that readers of an older snapshot may still need.
    An operator can expire those older than the maximum job duration.
    """
    referenced = _paths_in_use(store)
    referenced_parents = {path.rpartition("/")[0] for path in referenced}
    data_folders = files.glob_paths(
        store.spark, f"{store.location}/[^_]*/{'[0-9a-f]' * 32}"
    )
    folder_groups = (
        (
            files.list_subfolders(store.spark, folder)
            if folder in referenced_parents
            else [folder]
        )
        for folder in data_folders
    )
    return [
        folder
        for folders in folder_groups
        for folder in folders
        if folder not in referenced
    ]
