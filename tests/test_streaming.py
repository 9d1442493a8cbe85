"""Test that streaming results are unaffected by input order, batch boundaries and restarts."""

import json
import os
import random
import uuid
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ringledger import schema
from ringledger.analytics import reports
from ringledger.operators.enrichment import enrich
from ringledger.plans import load, merge, publish
from ringledger.sources import files
from ringledger.sources.folders import stream_parquet
from ringledger.sources.store import Snapshot, Store
from ringledger.streaming import contacts, loads, monitors, runner
from tests.comparing import sort_rows, compute_expected_reasons, rows
from tests.samples import (
    to_feed_messages,
    make_call,
    make_calls_df,
    add_ingestion_metadata,
    generate_edge_case_calls,
    generate_dirty_records,
    make_raw_df,
    make_record,
    write_parquet,
)

RECORDS = generate_dirty_records(240)
MESSAGES = to_feed_messages(RECORDS)
CALLS = generate_edge_case_calls(300)


def shuffled_batches(items, num_batches=3):
    shuffled = random.Random(5).sample(items, len(items))
    return [shuffled[i::num_batches] for i in range(num_batches)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes input batches one at a time, restarting the streaming query for each."""

    def run_batches(batches, input_schema, start_query):
        for batch in batches:
            write_parquet(
                tmp_path / "inbox" / f"{uuid.uuid4()}.parquet", batch, input_schema
            )
            start_query(
                stream_parquet(spark, str(tmp_path / "inbox"), input_schema)
            ).awaitTermination()

    return run_batches


def expected_message_reasons():
    readable = [
        record
        for record, message in zip(RECORDS, MESSAGES)
        if message["payload"].endswith("}")
    ]
    reasons_by_seq = {
        record["ingest_seq"]: reason
        for record, reason in zip(readable, compute_expected_reasons(readable))
    }
    return [reasons_by_seq.get(seq, "unreadable") for seq in range(len(MESSAGES))]


def accepted_calls(spark, reasons):
    return rows(
        enrich(
            make_raw_df(
                spark,
                [record for record, reason in zip(RECORDS, reasons) if reason is None],
            )
        )
    )


def fail_before_commit(*_):
    raise OSError("stopped")


def fail_after_commit(*arguments, write_manifest=files.write_text):
    write_manifest(*arguments)
    raise OSError("stopped")


def start_copy_stream(store, calls_df, every=None):
    return runner.stream_into(
        store,
        "copy",
        calls_df,
        lambda update, batch_df: update.append("copy", batch_df),
        {},
        every,
    )


def test_batch_is_applied_exactly_once_despite_failures_before_and_after_commit(
    spark, store, tmp_path, monkeypatch
):
    write_parquet(tmp_path / "inbox" / "0.parquet", CALLS[:4], schema.CALLS_SCHEMA)
    calls_df = stream_parquet(spark, str(tmp_path / "inbox"), schema.CALLS_SCHEMA)

    def run_query():
        start_copy_stream(store, calls_df).awaitTermination()

    for failing_write, expected_tables in (
        (fail_before_commit, []),
        (fail_after_commit, ["copy"]),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(files, "write_text", failing_write)
            run_query()
        assert store.snapshot().tables() == expected_tables
    run_query()
    assert store.read("copy").count() == 4


def test_restart_without_checkpoint_raises(spark, store, tmp_path):
    with store.update() as update:
        update.stream_batches["copy"] = 7
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        start_copy_stream(
            store, stream_parquet(spark, str(tmp_path), schema.CALLS_SCHEMA)
        )


def test_files_are_audited_once_with_one_file_per_batch(store, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_id, body in enumerate(["", "[]"]):
        (tmp_path / "inbox" / f"{file_id}.json").write_text(body)
    loads.load_arriving_files(
        store, str(tmp_path / "inbox"), files_per_batch=1
    ).awaitTermination()
    assert rows(store.read(loads.FILE_AUDIT), "file_id", "is_readable") == [
        (0, False),
        (1, True),
    ]
    assert store.read(load.INGESTION_LOG).count() == 2


def test_in_order_batch_avoids_full_scans_of_ledger_and_calls(
    spark, store, deliver, monkeypatch
):
    deliver([MESSAGES[:120]], schema.CALL_FEED_SCHEMA, partial(loads.load_feed, store))
    fully_scanned_tables = set()
    original_read = Snapshot.read

    def spy_read(snapshot, table, paths=None):
        fully_scanned_tables.update([table] if paths is None else [])
        return original_read(snapshot, table, paths)

    monkeypatch.setattr(Snapshot, "read", spy_read)
    deliver(
        [MESSAGES[120:] + MESSAGES[:9]],
        schema.CALL_FEED_SCHEMA,
        partial(loads.load_feed, store),
    )
    assert fully_scanned_tables == {load.INGESTION_LOG}
    assert rows(store.read(load.CALLS)) == accepted_calls(
        spark, expected_message_reasons()
    )


@pytest.mark.parametrize("is_streamed", [False, True])
def test_upsert_rewrites_only_date_partitions_with_superseded_rows(
    spark, store, deliver, is_streamed
):
    existing_records = [
        make_record(call_id=f"{day}{suffix}", start_time=f"2025-05-0{day}T09:00:00")
        for day in range(1, 6)
        for suffix in "abc"
    ]
    load.full_refresh(store, make_raw_df(spark, existing_records))
    files_before = set(store.read(load.CALLS).inputFiles())
    corrections = [
        make_record(call_id="2a", start_time="2025-05-02T10:00:00"),
        make_record(call_id="2b", start_time="2025-05-04T10:00:00"),
    ]
    if is_streamed:
        deliver(
            [add_ingestion_metadata(corrections)],
            schema.RAW_CALLS_SCHEMA,
            partial(loads.upsert_records, store),
        )
    else:
        merge.upsert_latest(store, make_raw_df(spark, corrections))
    (rewritten_file,) = files_before - set(store.read(load.CALLS).inputFiles())
    assert "2025-05-02" in rewritten_file
    assert rows(store.read(load.CALLS).groupBy(F.day("call_date")).count()) == [
        (1, 3),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 3),
    ]


def test_long_running_stream_compacts_small_files(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 3)
    for i in range(3):
        write_parquet(
            tmp_path / "inbox" / f"{i}.parquet", [CALLS[i]], schema.CALLS_SCHEMA
        )
    calls_df = stream_parquet(
        spark, str(tmp_path / "inbox"), schema.CALLS_SCHEMA, files_per_batch=1
    )
    query = start_copy_stream(store, calls_df, every="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert (store.read("copy").count(), len(store.read("copy").inputFiles())) == (3, 1)


@pytest.mark.usefixtures("large_data_plans")
def test_feed_is_loaded_in_message_order(spark, store, deliver):
    batches = shuffled_batches(MESSAGES + MESSAGES[::5])
    deliver(batches, schema.CALL_FEED_SCHEMA, lambda df: loads.load_feed(store, df))
    reasons = expected_message_reasons()
    assert rows(store.read(load.CALLS)) == accepted_calls(spark, reasons)
    assert rows(store.read(load.REJECTED_RECORDS), "message_id", "reason") == [
        (message_id, reason) for message_id, reason in enumerate(reasons) if reason
    ]
    log_totals_df = store.read(load.INGESTION_LOG).agg(
        F.count("*"), F.sum("records_processed"), F.sum("records_loaded")
    )
    assert rows(log_totals_df) == [(3, len(MESSAGES), reasons.count(None))]


def test_superseded_message_is_rejected_with_original_payload(store, deliver):
    first, second = to_feed_messages(
        add_ingestion_metadata(
            [
                make_record(call_id="a"),
                make_record(call_id="a", amount_promised="1.50e1"),
            ]
        )
    )
    deliver(
        [[second], [first]], schema.CALL_FEED_SCHEMA, partial(loads.load_feed, store)
    )
    assert rows(
        store.read(load.REJECTED_RECORDS),
        "message_id",
        "payload",
        "amount_promised",
        "reason",
    ) == [(second["message_id"], second["payload"], "1.50e1", "duplicate")]


def test_feed_deduplicates_against_batch_loaded_ids(spark, store, deliver):
    load.full_refresh(store, make_raw_df(spark, RECORDS))
    rows_before = rows(store.read(load.CALLS))
    deliver([MESSAGES], schema.CALL_FEED_SCHEMA, lambda df: loads.load_feed(store, df))
    assert rows(store.read(load.CALLS)) == rows_before


def test_file_audit_is_independent_of_arrival_order(spark, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    bodies = {
        i: json.dumps(RECORDS[40 * i : 40 * i + 40], default=str) for i in range(6)
    }
    bodies |= {6: "[]", 7: bodies[0][:-1], 8: "", 9: bodies[1], 10: ""}
    for file_ids in ([9, 4, 8, 2, 7], [0, 6, 1, 5, 3], [10]):
        for file_id in file_ids:
            (inbox / f"{file_id}.json").write_text(bodies[file_id])
        loads.load_arriving_files(store, str(inbox)).awaitTermination()

    reasons = compute_expected_reasons(RECORDS)
    loaded_counts = [reasons[40 * i : 40 * i + 40].count(None) for i in range(6)]
    assert rows(store.read(loads.FILE_AUDIT).drop("file_name")) == [
        *((i, True, 40, 40 - count, count) for i, count in enumerate(loaded_counts)),
        (6, True, 0, 0, 0),
        (7, False, 0, 0, 0),
        (8, False, 0, 0, 0),
        (9, True, 40, 40, 0),
        (10, False, 0, 0, 0),
    ]
    assert rows(store.read(load.CALLS)) == accepted_calls(spark, reasons)
    assert store.read(load.REJECTED_RECORDS).count() == 280 - sum(loaded_counts)
    assert rows(store.read(load.UNREADABLE_FILES), "file_id") == [(7,), (8,), (10,)]


def test_file_stream_handles_empty_folder_and_old_modification_times(store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    loads.load_arriving_files(store, str(inbox)).awaitTermination()
    assert store.read(loads.FILE_AUDIT).count() == store.read(load.CALLS).count() == 0
    for file_id, modified_at in enumerate((datetime(2025, 5, 1), datetime(2024, 5, 1))):
        (inbox / f"{file_id}.json").write_text("[]")
        os.utime(inbox / f"{file_id}.json", (modified_at.timestamp(),) * 2)
        loads.load_arriving_files(store, str(inbox)).awaitTermination()
    assert rows(store.read(loads.FILE_AUDIT), "file_id") == [(0,), (1,)]


def test_streaming_upsert_matches_batch_upsert(spark, store, deliver, tmp_path):
    batch_store = Store(spark, str(tmp_path / "at once"))
    existing_calls = [
        make_call(f"CALL_{i}", "2025-03-09T08:00:00") for i in range(0, 60, 3)
    ]
    for target in (store, batch_store):
        with target.update() as update:
            update.replace(load.CALLS, make_calls_df(spark, existing_calls))
    merge.upsert_latest(batch_store, make_raw_df(spark, RECORDS))
    deliver(
        shuffled_batches(RECORDS),
        schema.RAW_CALLS_SCHEMA,
        lambda df: loads.upsert_records(store, df),
    )
    assert rows(store.read(load.CALLS)) == rows(batch_store.read(load.CALLS))


def test_feed_quality_counts_each_message_by_final_validation_result(store, deliver):
    batches = shuffled_batches(MESSAGES + MESSAGES[::5])
    deliver(
        batches,
        schema.CALL_FEED_SCHEMA,
        lambda df: monitors.monitor_feed_quality(store, df),
    )
    counts_by_hour = defaultdict(Counter)
    for message, reason in zip(MESSAGES, expected_message_reasons()):
        counts_by_hour[message["received_at"].replace(minute=0, tzinfo=None)][
            reason
        ] += 1
    assert rows(store.read(monitors.FEED_QUALITY)) == sort_rows(
        (
            hour,
            counts.total(),
            *(
                counts[reason]
                for reason in (None, *schema.REJECT_REASONS, "unreadable")
            ),
        )
        for hour, counts in counts_by_hour.items()
    )


def test_hourly_volume_counts_each_call_once_by_event_time(store, deliver):
    deliver(
        shuffled_batches(RECORDS),
        schema.RAW_CALLS_SCHEMA,
        lambda df: monitors.monitor_hourly_volume(store, df),
    )
    outcomes_by_key = defaultdict(list)
    for record, reason in zip(RECORDS, compute_expected_reasons(RECORDS)):
        if reason is None:
            start_time_ist = datetime.strptime(
                record["start_time"], "%Y-%m-%dT%H:%M:%S"
            ) + timedelta(hours=5.5)
            outcomes_by_key[
                start_time_ist.replace(minute=0), record["language"]
            ].append(record["call_outcome"])
    assert rows(
        monitors.get_hourly_volume(store).drop("connect_rate_pct")
    ) == sort_rows(
        (*key, len(outcomes), outcomes.count("connected"))
        for key, outcomes in outcomes_by_key.items()
    )


def test_streaming_reports_match_batch_reports(spark, deliver, tmp_path):
    stream_dir = tmp_path / "live"
    batch_dir = tmp_path / "at once"
    checkpoint = str(tmp_path / "checkpoint")
    batches = shuffled_batches(CALLS, 2)
    deliver(
        batches,
        schema.CALLS_SCHEMA,
        lambda df: monitors.publish_streaming_reports(df, str(stream_dir), checkpoint),
    )
    publish.write_reports(
        reports.aggregate_call_metrics(make_calls_df(spark, CALLS)), str(batch_dir)
    )
    for name in publish.REPORT_FILES:
        assert (stream_dir / f"{name}.csv").read_bytes() == (
            batch_dir / f"{name}.csv"
        ).read_bytes()


def test_agent_reenters_ranking_with_full_counts_when_only_top_agents_are_stored(
    spark, deliver, tmp_path
):
    stream_dir = tmp_path / "live"
    checkpoint = str(tmp_path / "checkpoint")
    steps = {
        "aabbbcd": ["b,3", "a,2", "d,1"],
        "eeeefffff": ["f,5", "e,4", "b,3"],
        "aaaac": ["a,6", "f,5", "e,4"],
    }
    for agents, expected in steps.items():
        batch = [
            make_call(f"{agents}{i}", "2025-03-01T10:00:00", agent_id=agent)
            for i, agent in enumerate(agents)
        ]
        deliver(
            [batch],
            schema.CALLS_SCHEMA,
            lambda df: monitors.publish_streaming_reports(
                df, str(stream_dir), checkpoint
            ),
        )
        assert [
            line[:3]
            for line in (stream_dir / "q4_top_agents.csv").read_text().splitlines()[1:]
        ] == expected
        assert (
            Store(spark, checkpoint)
            .read(monitors.REPORT_AGGREGATES)
            .filter("has_agent")
            .count()
            == 3
        )


@pytest.mark.usefixtures("large_data_plans")
def test_open_callbacks(store, deliver, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    hot_key_requests = [
        make_call(
            f"x{i}",
            datetime(2025, 3, 1, 0, i),
            customer_phone="stuck",
            call_outcome="callback_requested",
        )
        for i in range(60)
    ]
    calls = (
        CALLS
        + hot_key_requests
        + [make_call("y", "2025-03-01T00:10:00", customer_phone="stuck")]
    )
    *initial_batches, last_batch = shuffled_batches(calls)
    deliver(
        initial_batches,
        schema.CALLS_SCHEMA,
        partial(contacts.track_open_callbacks, store),
    )
    (compacted_path,) = store.snapshot().paths(contacts.CALLBACK_CHANGES)
    deliver(
        [last_batch], schema.CALLS_SCHEMA, partial(contacts.track_open_callbacks, store)
    )
    assert compacted_path in store.snapshot().paths(contacts.CALLBACK_CHANGES)
    open_request_times = defaultdict(list)
    connects = [
        (call["customer_phone"], call["start_time_ist"])
        for call in calls
        if call["call_outcome"] == "connected"
    ]
    for call in calls:
        phone, start_time = call["customer_phone"], call["start_time_ist"]
        is_resolved = any(
            connected_phone == phone and connected_at > start_time
            for connected_phone, connected_at in connects
        )
        if call["call_outcome"] == "callback_requested" and not is_resolved:
            open_request_times[phone].append(start_time)
    assert len(open_request_times["stuck"]) == 50
    assert rows(contacts.get_open_callbacks(store)) == sort_rows(
        (phone, len(times), min(times), max(times))
        for phone, times in open_request_times.items()
    )


def test_connected_call_state_survives_batch_replay(store, deliver, monkeypatch):
    connected_call = make_call("a", "2025-03-03T11:00:00")
    callback_request = make_call("b", call_outcome="callback_requested")
    start_query = partial(contacts.track_open_callbacks, store)
    deliver([[]], schema.CALLS_SCHEMA, start_query)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "write_text", fail_after_commit)
        deliver([[connected_call]], schema.CALLS_SCHEMA, start_query)
    deliver([[callback_request], []], schema.CALLS_SCHEMA, start_query)
    assert store.snapshot().stream_batches["track_open_callbacks"] >= 2
    assert contacts.get_open_callbacks(store).count() == 0


def test_contact_sessions(store, deliver):
    deliver(
        shuffled_batches(CALLS),
        schema.CALLS_SCHEMA,
        lambda df: contacts.track_contact_sessions(store, df),
    )
    sessions = []
    for phone, start_time, outcome in sorted(
        map(itemgetter("customer_phone", "start_time_ist", "call_outcome"), CALLS)
    ):
        if (
            not sessions
            or sessions[-1][0] != phone
            or start_time - sessions[-1][2] > timedelta(minutes=30)
        ):
            sessions.append((phone, start_time, start_time, 0, 0))
        _, session_start, _, call_count, connected_count = sessions[-1]
        sessions[-1] = (
            phone,
            session_start,
            start_time,
            call_count + 1,
            connected_count + (outcome == "connected"),
        )
    assert rows(store.read(contacts.CONTACT_SESSIONS)) == sessions


def test_late_arriving_call_merges_two_sessions(store, deliver):
    first, middle, last = (
        make_call(time, f"2025-03-03T{time}")
        for time in ("10:00:00", "10:30:00", "11:00:00")
    )
    deliver(
        [[first, last], [middle]],
        schema.CALLS_SCHEMA,
        lambda df: contacts.track_contact_sessions(store, df),
    )
    assert rows(
        store.read(contacts.CONTACT_SESSIONS), "session_start", "total_calls"
    ) == [(first["start_time_ist"], 3)]
