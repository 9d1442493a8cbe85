"""Tests for the batch jobs that write to the store. Malformed records and files are synthetic."""

import json
import time
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, minute, raise_error, when

from ringledger.operators.dedup import DuplicateKeyError
from ringledger.operators.ordering import Running
from ringledger.operators.validation import record_error_reason
from ringledger.plans import history, load, merge, publish, quarantine, queries
from ringledger.schema import CALL_FEED_SCHEMA
from ringledger.sources.store import PARTITION_COLUMN, Snapshot, Store
from tests.comparing import query_duckdb, sort_rows, rows
from tests.samples import (
    to_feed_messages,
    to_arrow_table,
    make_call,
    make_calls_df,
    generate_dirty_records,
    make_raw_df,
    make_record,
)

BATCH = [
    make_record(call_id="a"),
    make_record(call_id="a", start_time="2025-05-08T09:00:00"),
    make_record(call_id="b", amount_promised=None),
    make_record(call_id="c", language="hindi"),
]
EDGE_CASE_CALLS = [
    make_call(None, "2025-05-01T09:00:00"),
    make_call("twice", "2025-05-02T09:00:00"),
    make_call("twice", "2025-05-09T09:00:00"),
    make_call("undated", "2025-05-03T09:00:00", call_date=None),
    make_call("untimed", "2025-05-04T09:00:00", start_time_ist=None),
]
EDGE_CASE_BATCH = [
    *(
        make_record(call_id=call_id)
        for call_id in (None, None, "", "twice", "undated", "untimed")
    ),
    *[make_record(call_id="copied", ingest_seq=20)] * 2,
    make_record(call_id="unplaced", ingest_seq=None),
]
LOG_COUNT_COLUMNS = ("id", "records_processed", "records_rejected", "records_loaded")


def test_full_refresh_overwrites_calls_stores_rejects_and_logs_run(spark, store):
    load.full_refresh(
        store,
        make_raw_df(
            spark, [make_record(call_id="old", start_time="2020-01-01T00:00:00")]
        ),
    )
    started_at = time.time()
    summary = load.full_refresh(store, make_raw_df(spark, BATCH))

    assert summary == load.LoadSummary(
        2, {"medium": 2}, {"duplicate": 1, "bad_type": 1}, amounts_imputed=1
    )
    assert rows(store.read(load.CALLS), "call_id") == [("a",), ("b",)]
    assert rows(
        store.read(load.REJECTED_RECORDS), "run_id", "ingest_seq", "language", "reason"
    ) == [
        (2, 1, "Hindi", "duplicate"),
        (2, 3, "hindi", "bad_type"),
    ]
    log_df = store.read(load.INGESTION_LOG)
    assert rows(log_df, *LOG_COUNT_COLUMNS) == [(1, 1, 0, 1), (2, 4, 2, 2)]
    assert (
        started_at
        <= log_df.agg(F.max("run_timestamp").cast("double")).first()[0]
        <= time.time()
    )


def test_full_refresh_with_empty_batch_truncates_table_and_logs_run(spark, store):
    load.full_refresh(store, make_raw_df(spark, BATCH))
    load.full_refresh(store, make_raw_df(spark, []))
    assert store.read(load.CALLS).count() == 0
    assert rows(store.read(load.INGESTION_LOG), *LOG_COUNT_COLUMNS)[-1] == (2, 0, 0, 0)


class IdsOnlyStore(Store):
    """Store that writes only IDs to the call and reject data files, so other columns cannot be read back."""

    def write_rows(self, table, df):
        if table in (load.CALLS, load.REJECTED_RECORDS):
            df = df.drop(*set(df.columns) - {"call_id", PARTITION_COLUMN})
        return super().write_rows(table, df)


def test_load_summary_does_not_reread_written_files(spark, store):
    summary = load.full_refresh(
        IdsOnlyStore(spark, store.location), make_raw_df(spark, BATCH)
    )
    assert summary == load.LoadSummary(
        1, {"medium": 2}, {"duplicate": 1, "bad_type": 1}, amounts_imputed=1
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    "batch",
    [
        generate_dirty_records(200),
        [make_record(call_id=None)] * 2,
        [make_record(call_id="")],
        [],
    ],
)
def test_load_summary_matches_stored_rows(spark, store, batch):
    summary = load.full_refresh(store, make_raw_df(spark, batch))
    calls_df = store.read(load.CALLS)
    rejected_df = store.read(load.REJECTED_RECORDS)
    assert summary.calls_by_bucket == dict(
        rows(calls_df.groupBy("duration_bucket").count())
    )
    assert summary.rejects_by_reason == dict(
        rows(rejected_df.groupBy("reason").count())
    )
    assert (summary.records_read, summary.amounts_imputed) == (
        len(batch),
        calls_df.filter("is_amount_imputed").count(),
    )


def test_reruns_append_to_existing_ingestion_log(spark, small_dataset):
    previous_runs = query_duckdb(
        small_dataset,
        f"SELECT {', '.join(LOG_COUNT_COLUMNS)} FROM ingestion_log ORDER BY id",
    ).to_pylist()
    *retained_runs, first_rerun, second_rerun = rows(
        queries.etl_rerun_audit_log(spark, small_dataset), *LOG_COUNT_COLUMNS
    )
    assert retained_runs == [tuple(run.values()) for run in previous_runs]
    read_count, loaded_count = (
        len(query_duckdb(small_dataset, sql))
        for sql in ("FROM raw_calls", queries.ETL_FULL_REFRESH_SQL)
    )
    assert [first_rerun, second_rerun] == [
        (
            retained_runs[-1][0] + offset,
            read_count,
            read_count - loaded_count,
            loaded_count,
        )
        for offset in (1, 2)
    ]


class FailingStore(Store):
    """Store whose write tasks fail on call_id "b" in the calls table."""

    def write_rows(self, table, df):
        if table == load.CALLS:
            df = df.filter(
                when(col("call_id") == "b", raise_error(lit("disk full"))).otherwise(
                    True
                )
            )
        return super().write_rows(table, df)


def test_failed_load_commits_nothing_and_can_be_rerun(spark, store, tmp_path):
    load.full_refresh(store, make_raw_df(spark, [make_record(call_id="old")]))
    reports_dir = tmp_path / "reports"
    with pytest.raises(PySparkException, match="disk full"):
        publish.refresh_and_publish(
            FailingStore(spark, store.location),
            make_raw_df(spark, BATCH),
            str(reports_dir),
        )
    assert rows(store.read(load.CALLS), "call_id") == [("old",)]
    assert store.read(load.REJECTED_RECORDS).count() == 0
    assert not reports_dir.exists()

    load.full_refresh(store, make_raw_df(spark, BATCH))
    assert rows(store.read(load.CALLS), "call_id") == [("a",), ("b",)]
    assert rows(store.read(load.INGESTION_LOG), "id") == [(1,), (2,)]


def test_task_retries_do_not_affect_calls_or_counts(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    raw_df = make_raw_df(spark, BATCH).coalesce(1)
    summary = load.full_refresh(
        store, raw_df.mapInArrow(fail_first_attempt, raw_df.schema)
    )
    assert (summary.records_read, summary.records_accepted) == (4, 2)
    assert rows(store.read(load.CALLS), "call_id") == [("a",), ("b",)]


def test_load_raises_on_unresolved_duplicate_call_id(spark, store):
    duplicates_df = make_raw_df(
        spark, [make_record(ingest_seq=1), make_record(ingest_seq=1)]
    )
    with pytest.raises(DuplicateKeyError):
        load.full_refresh(store, duplicates_df)
    with pytest.raises(DuplicateKeyError):
        load.load_unvalidated(store, "records", duplicates_df)
    assert store.snapshot().tables() == []


def test_files_load_in_numeric_order(store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "10.json").write_text(
        json.dumps([make_record(agent_id="late"), make_record(call_id="b", extra=1)])
    )
    (input_dir / "9.json").write_text(
        json.dumps(
            [make_record(language=None), make_record(agent_id="early", retry_flag=True)]
        )
    )
    (input_dir / "11.json").write_text('[{"call_id": "cut')
    (input_dir / "12.json").touch()

    summary = load.load_files(store, str(input_dir))
    assert (summary.records_read, summary.rejects_by_reason) == (
        4,
        {"missing_field": 1, "duplicate": 1},
    )
    assert rows(store.read(load.CALLS), "call_id", "agent_id") == [
        ("CALL_1", "early"),
        ("b", "AGT_1"),
    ]
    assert rows(store.read(load.UNREADABLE_FILES), "file_id", "body") == [
        (11, '[{"call_id": "cut'),
        (12, ""),
    ]
    assert load.load_files(store, str(input_dir), append=True).records_accepted == 0


def test_numerically_equal_ids_with_different_formatting_stay_distinct(store, tmp_path):
    body = json.dumps([make_record(call_id=1.1), make_record(call_id=2.2)]).replace(
        "2.2", "1.10"
    )
    (tmp_path / "calls.json").write_text(body)
    load.load_files(store, str(tmp_path / "calls.json"))
    assert rows(store.read(load.CALLS), "call_id") == [("1.1",), ("1.10",)]


def test_history_updates_incrementally_without_duplicate_versions(spark, store):
    records = [
        make_record(start_time=f"2025-05-{day}T09:00:00")
        for day in (11, 10, 12, 12, 13)
    ]
    history.update_version_history(store, make_raw_df(spark, records[:3]))
    history.update_version_history(store, make_raw_df(spark, records))
    validity_minutes = minute("valid_from"), minute("valid_to")
    assert rows(
        store.read(history.CALL_VERSIONS),
        "version_no",
        F.day("call_date"),
        *validity_minutes,
        "is_current",
    ) == [
        (1, 11, 0, 14, False),
        (2, 12, 14, 28, False),
        (3, 13, 28, None, True),
    ]


def store_calls(store, calls):
    """Append calls directly to the store, bypassing load validation."""
    with store.update() as update:
        load.ensure_tables(update)
        update.append(load.CALLS, make_calls_df(store.spark, calls))


def test_history_sorts_only_calls_with_multiple_versions(spark, store, monkeypatch):
    sorted_ids = set()
    original_over_skewed_keys = Running.over_skewed_keys

    def spy_over_skewed_keys(running, versions_df, keys, **kwargs):
        sorted_ids.update(call_id for (call_id,) in rows(versions_df, "call_id"))
        return original_over_skewed_keys(running, versions_df, keys, **kwargs)

    monkeypatch.setattr(Running, "over_skewed_keys", spy_over_skewed_keys)
    store_calls(store, [make_call("corrected"), make_call("untouched")])
    history.update_version_history(
        store, make_raw_df(spark, [*BATCH, make_record(call_id="corrected")])
    )
    assert sorted_ids == {"a", "corrected"}
    assert rows(
        store.read(history.CALL_VERSIONS).filter("is_current"), "call_id", "version_no"
    ) == [
        ("a", 2),
        ("b", 1),
        ("corrected", 2),
        ("untouched", 1),
    ]
    assert rows(store.read(load.INGESTION_LOG), *LOG_COUNT_COLUMNS) == [(1, 5, 1, 4)]


@pytest.mark.parametrize("is_large", [False, True])
def test_history_handles_null_ids_duplicate_ids_and_empty_batch(
    spark, store, request, is_large
):
    if is_large:
        request.getfixturevalue("large_data_plans")
    store_calls(store, EDGE_CASE_CALLS)
    for batch in (EDGE_CASE_BATCH, []):
        history.update_version_history(store, make_raw_df(spark, batch))
    versions = rows(
        store.read(history.CALL_VERSIONS),
        "call_id",
        "version_no",
        F.day("start_time_ist"),
        "is_current",
    )
    assert versions == sort_rows(
        [
            (None, 1, 1, True),
            ("", 1, 7, True),
            *[("copied", 2, 7, True)] * 2,
            ("twice", 1, 2, False),
            ("twice", 2, 7, False),
            ("twice", 3, 9, True),
            ("undated", 1, 3, False),
            ("undated", 2, 7, True),
            ("untimed", 1, None, False),
            ("untimed", 2, 7, False),
        ]
    )
    assert rows(store.read(load.INGESTION_LOG), *LOG_COUNT_COLUMNS) == [
        (1, 9, 2, 6),
        (2, 0, 0, 0),
    ]


def test_append_is_idempotent_and_independent_of_batching(spark, store, tmp_path):
    records = generate_dirty_records(120)
    single_batch_store = Store(spark, str(tmp_path / "at once"))
    load.append_batch(single_batch_store, make_raw_df(spark, records))
    load.append_batch(store, make_raw_df(spark, records[:50]))
    load.append_batch(store, make_raw_df(spark, records[50:]))
    assert load.append_batch(store, make_raw_df(spark, records)).records_accepted == 0
    assert rows(store.read(load.CALLS)) == rows(single_batch_store.read(load.CALLS))


def test_upsert_moves_updated_call_to_new_partition_and_is_idempotent(spark, store):
    load.full_refresh(
        store,
        make_raw_df(
            spark,
            [make_record(call_id="a"), make_record(call_id="b", agent_id="first")],
        ),
    )
    updates_df = make_raw_df(spark, [*BATCH, make_record(call_id="d")])
    merge.upsert_latest(store, updates_df)
    assert rows(
        merge.calls_with_merge_action(store),
        "call_id",
        "agent_id",
        F.day("call_date"),
        "merge_action",
    ) == [
        ("a", "AGT_1", 8, "updated"),
        ("b", "first", 7, "kept"),
        ("d", "AGT_1", 7, "inserted"),
    ]
    assert rows(store.read(load.REJECTED_RECORDS), "run_id", "call_id", "reason") == [
        (2, "c", "bad_type")
    ]
    assert rows(store.read(load.INGESTION_LOG), *LOG_COUNT_COLUMNS)[-1] == (2, 5, 1, 2)

    merged_rows = rows(store.read(load.CALLS))
    merge.upsert_latest(store, updates_df)
    assert rows(store.read(load.CALLS)) == merged_rows


def with_read_counter(df, rows_read):
    """Wrap a DataFrame so that every row read increments the `rows_read` accumulator."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_log_merge_scans_records_once(spark, store):
    rows_read = spark.sparkContext.accumulator(0)
    with store.update() as update:
        load.ensure_tables(update)
        merge.log_merge(
            update,
            with_read_counter(make_raw_df(spark, BATCH), rows_read).withColumn(
                "reason", record_error_reason()
            ),
            2,
        )
    assert rows_read.value == len(BATCH)
    assert rows(store.read(load.INGESTION_LOG), *LOG_COUNT_COLUMNS) == [(1, 4, 1, 2)]


def test_small_upsert_scans_stored_ids_once(spark, store, monkeypatch):
    store_calls(
        store,
        [
            make_call("a", "2025-05-01T09:00:00"),
            make_call("untouched", "2025-05-02T09:00:00"),
        ],
    )
    (partition_dir,) = (
        path
        for path in store.snapshot().paths(load.CALLS)
        if path.endswith("2025-05-02")
    )
    (untouched_file,) = Path(partition_dir.removeprefix("file:")).glob("*.parquet")
    original_bytes = untouched_file.read_bytes()
    original_match = Snapshot.match

    def corrupt_file_and_match(*args, **kwargs):
        untouched_file.write_bytes(
            b"made up for the test, so that reading the file again fails"
        )
        return original_match(*args, **kwargs)

    monkeypatch.setattr(Snapshot, "match", corrupt_file_and_match)
    merge.upsert_latest(store, make_raw_df(spark, BATCH))
    untouched_file.write_bytes(original_bytes)
    assert rows(store.read(load.CALLS), "call_id", F.day("call_date")) == [
        ("a", 8),
        ("b", 7),
        ("untouched", 2),
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_upsert_handles_null_ids_duplicate_ids_and_empty_batch(
    spark, store, request, is_large
):
    if is_large:
        request.getfixturevalue("large_data_plans")
    store_calls(store, EDGE_CASE_CALLS)
    for batch in (EDGE_CASE_BATCH, []):
        merge.upsert_latest(store, make_raw_df(spark, batch))
    upserted_rows = [
        (call_id, 7)
        for call_id in ("", "copied", "twice", "undated", "unplaced", "untimed")
    ]
    assert rows(
        store.read(load.CALLS), "call_id", F.day("start_time_ist")
    ) == sort_rows([(None, 1), ("untimed", None), *upserted_rows])
    assert rows(store.read(load.INGESTION_LOG), *LOG_COUNT_COLUMNS) == [
        (1, 9, 2, 6),
        (2, 0, 0, 0),
    ]


def test_upsert_cleans_up_scratch_directory(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "ringledger.session._shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    store_calls(store, [make_call("a")])
    merge.upsert_latest(store, make_raw_df(spark, BATCH))
    assert list(tmp_path.glob("scratch/*")) == []


def test_upsert_initializes_empty_store(spark, store):
    merge.upsert_latest(store, make_raw_df(spark, BATCH))
    assert rows(merge.calls_with_merge_action(store), "call_id", "merge_action") == [
        (call_id, "inserted") for call_id in "ab"
    ]


def test_daily_volume_does_not_double_count_calls(spark, store):
    merge.rebuild_daily_volume(store)
    merge.append_with_daily_volume(store, make_raw_df(spark, BATCH))
    merge.append_with_daily_volume(
        store,
        make_raw_df(
            spark, [*BATCH, make_record(call_id="late", call_outcome="dropped")]
        ),
    )
    assert rows(
        store.read(merge.DAILY_VOLUME), "total_calls", "connected", "added_calls"
    ) == [(3, 2, 1)]


def test_replay_accepts_repaired_records_and_keeps_raw_values_in_quarantine(
    spark, store
):
    batch = [
        make_record(call_id="a", language=" Hindi"),
        *BATCH,
        make_record(call_id="d", language=" Tamil"),
    ]
    quarantine.split_batch(store, make_raw_df(spark, batch))
    quarantine.replay_repaired(store)
    assert rows(store.read(quarantine.ACCEPTED_RECORDS), "call_id", "language") == [
        (call_id, "Hindi") for call_id in "abc"
    ]
    assert rows(
        store.read(quarantine.QUARANTINE), "ingest_seq", "language", "reason"
    ) == [
        (0, " Hindi", "duplicate"),
        (2, "Hindi", "duplicate"),
        (5, " Tamil", "bad_type"),
    ]


def test_unparseable_messages_are_deduplicated_and_stored_with_payload(spark, store):
    messages = to_feed_messages(generate_dirty_records(20))
    quarantine.stage_messages(
        store, spark.createDataFrame(to_arrow_table(messages * 2, CALL_FEED_SCHEMA))
    )
    assert store.read(quarantine.MESSAGE_RECORDS).count() == 20
    assert rows(store.read(quarantine.UNREADABLE_MESSAGES), "payload") == sort_rows(
        (messages[i]["payload"],) for i in (5, 16)
    )
