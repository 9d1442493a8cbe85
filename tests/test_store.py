import shutil

import pytest
from pyspark.sql.functions import col, lit

from ringledger.plans import upkeep
from ringledger.plans.inspection import table_row_counts
from ringledger.sources.store import ConcurrentUpdateError, Store
from tests.comparing import rows


def ids(source, table="numbers"):
    return [row_id for (row_id,) in rows(source.read(table), "id")]


def append(store, df, table="numbers"):
    with store.update() as update:
        update.append(table, df)


def test_changes_become_visible_atomically_on_commit(spark, store):
    append(store, spark.range(2))
    old_snapshot = store.snapshot()
    with store.update() as update:
        update.replace("numbers", spark.range(5, 6))
        update.create("others", spark.range(0).schema)
        assert (ids(update), ids(store), store.snapshot().tables()) == (
            [5],
            [0, 1],
            ["numbers"],
        )
    assert rows(table_row_counts(store)) == [("numbers", 1), ("others", 0)]
    assert ids(old_snapshot) == [0, 1]


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as stale_update:
        stale_update.append("numbers", spark.range(9, 10))
        append(store, spark.range(1))
    assert ids(store) == [0]


def test_snapshot_reads_latest_version(store):
    for version in range(1, 12):
        with store.update() as update:
            update.stream_batches["counter"] = version
        assert store.snapshot().stream_batches == {"counter": version}


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    append(store, spark.range(1))
    append(store, spark.range(1, 2).withColumn("note", lit("new")))
    assert rows(store.read("numbers")) == [(0, None), (1, "new")]
    with pytest.raises(TypeError, match="id:bigint"):
        append(store, spark.range(1).select(col("id").cast("string")))


def test_substitute_rewrites_only_matched_paths(spark, store, tmp_path):
    external_dir = tmp_path / "given rows"
    spark.range(2, 4, numPartitions=1).write.parquet(str(external_dir))
    external_files = sorted(external_dir.iterdir())
    with store.update() as update:
        update.create("numbers", spark.range(0).schema, part_by="id div 2")
        update.adopt("numbers", spark.range(0).schema, str(external_dir))
        update.append("numbers", spark.range(6).filter("id NOT IN (2, 3)"))
        files_before = set(update.read("numbers").inputFiles())
        match = update.match("numbers", spark.range(3, 4))
        update.substitute(match, match.rows.select((col("id") * 10).alias("id")))
    assert ids(store) == [0, 1, 2, 4, 5, 30]
    assert len(files_before & set(store.read("numbers").inputFiles())) == 2
    assert sorted(external_dir.iterdir()) == external_files


def test_copied_store_reads_its_own_files(spark, tmp_path):
    append(Store(spark, str(tmp_path / "original")), spark.range(2))
    backup_store = Store(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "backup"))
    )
    assert ids(backup_store) == [0, 1]
    assert all("/backup/" in path for path in backup_store.read("numbers").inputFiles())


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(spark, store):
    for start in (0, 4):
        append(store, spark.range(start, start + 4, numPartitions=2))
    old_folders = store.snapshot().paths("numbers")
    assert upkeep.list_unreferenced_folders(store) == []
    upkeep.compact(store)
    assert ids(store) == list(range(8))
    assert len(store.read("numbers").inputFiles()) == 1
    assert sorted(upkeep.list_unreferenced_folders(store)) == sorted(old_folders)


def test_vacuum_deletes_only_superseded_folders_from_current_run(spark, store):
    append(Store(spark, store.location), spark.range(1))
    (other_run_folder,) = store.snapshot().paths("numbers")
    append(store, spark.range(1, 2))
    with store.update() as update:
        update.replace("numbers", spark.range(2, 3))
        assert upkeep.vacuum(store) == []
    assert len(upkeep.vacuum(store)) == 1 and upkeep.vacuum(store) == []
    assert ids(store) == [2] and rows(upkeep.read_rows_on_disk(store, "numbers")) == [
        (0,),
        (2,),
    ]
    assert upkeep.list_unreferenced_folders(store) == [other_run_folder]


def test_reading_unknown_table_raises(store):
    with pytest.raises(LookupError, match="calls"):
        store.read("calls")
