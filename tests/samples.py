"""Builders for small test inputs. All IDs, phone numbers and corrupted strings are synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ringledger import schema

ARRIVAL_TIME = datetime(2025, 3, 9, 1, 0, tzinfo=timezone.utc)

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded\t",
    'say "hi", twice',
    '""',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nlines\r",
    "#comment",
    "null",
    "९८७ ₹ 😀",
)

_DIRTY_FIELD_VALUES = {
    "call_id": [None, "", " CALL_1", "call_1"],
    "agent_id": [None, ""],
    "customer_phone": [None, "", "+91-12345"],
    "start_time": [
        None,
        "",
        "NOT-A-DATE",
        " 2025-03-09 02:30:00Z\n",
        "2025-3-9t2:5:0",
        "2025-02-30T10:00:00",
    ],
    "end_time": [
        None,
        "2025-03-09T24:00:00",
        "1970-01-01T00:00:00",
        "2025-03-09T02:40:00Z",
    ],
    "call_outcome": [
        None,
        "voicemail",
        "\N{NO-BREAK SPACE}Connected",
        "CALLBAC\N{KELVIN SIGN}_REQUESTED",
    ],
    "language": [None, "hindi ", "Tamil"],
    "disposition_code": [None, *EDGE_CASE_TEXTS],
    "amount_promised": ["NaN", "0", "-12.5", "1.2e+04", "12,500", "", "1e999"],
    "retry_flag": [None, "1", "0", "True", "unsure"],
}


def make_record(**overrides):
    """Return a valid raw record with the given field overrides applied."""
    return {
        "call_id": "CALL_1",
        "agent_id": "AGT_1",
        "customer_phone": "0123456789",
        "start_time": "2025-05-07T09:00:00",
        "end_time": "2025-05-07T09:02:00",
        "call_outcome": "connected",
        "language": "Hindi",
        "disposition_code": "D02",
        "amount_promised": "750.5",
        "retry_flag": "false",
    } | overrides


def add_ingestion_metadata(records):
    """Return the records with a zero-based ``ingest_seq`` and a ``received_at`` timestamp."""
    return [
        {"ingest_seq": seq, "received_at": ARRIVAL_TIME + timedelta(minutes=7 * seq)}
        | record
        for seq, record in enumerate(records)
    ]


def generate_dirty_records(count, seed=1):
    """Generate raw records with all defect types, duplicate IDs, tied start times and a hot ID in a third of rows."""
    rng = random.Random(seed)
    records = []
    for _ in range(count):
        start = datetime(2025, 3, 8, 18, 30) + timedelta(hours=4 * rng.randrange(4))
        record = make_record(
            call_id=(
                "CALL_0"
                if rng.random() < 1 / 3
                else f"CALL_{rng.randrange(count // 4)}"
            ),
            agent_id=f"AGT_{rng.randrange(5)}",
            start_time=start.isoformat(),
            end_time=(
                start + timedelta(seconds=rng.choice([-5, 59, 60, 300, 301, 3000]))
            ).isoformat(),
            call_outcome=rng.choice(schema.OUTCOMES),
            language=rng.choice(schema.LANGUAGES),
            amount_promised=rng.choice([None, "100.01", "2500"]),
        )
        for field, dirty_values in _DIRTY_FIELD_VALUES.items():
            if rng.random() < 0.08:
                record[field] = rng.choice(dirty_values)
        records.append(record)
    return add_ingestion_metadata(records)


def to_feed_messages(records):
    """Convert records to feed messages, truncating every eleventh payload."""
    payloads = [
        json.dumps({field: record[field] for field in schema.RECORD_FIELDS})
        for record in records
    ]
    return [
        {
            "message_id": i,
            "received_at": record["received_at"],
            "payload": payload[:-9] if i % 11 == 5 else payload,
        }
        for i, (record, payload) in enumerate(zip(records, payloads))
    ]


def make_call(call_id, start="2025-03-03T10:00:00", seconds=120, **overrides):
    """Build a stored call with consistent derived columns, then apply the given column overrides."""
    start = datetime.fromisoformat(start) if isinstance(start, str) else start
    return {
        "call_id": call_id,
        "agent_id": "AGT_1",
        "customer_phone": "0123456789",
        "start_time_ist": start,
        "end_time_ist": start + timedelta(seconds=seconds),
        "call_outcome": "connected",
        "language": "Hindi",
        "disposition_code": "D01",
        "amount_promised": 100.0,
        "retry_flag": False,
        "call_duration_seconds": seconds,
        "call_hour": start.hour,
        "call_date": start.date(),
        "is_weekend": start.weekday() >= 5,
        "duration_bucket": (
            "short" if seconds < 60 else "long" if seconds > 300 else "medium"
        ),
        "is_amount_imputed": False,
    } | overrides


def generate_edge_case_calls(count, seed=2):
    """Generate stored calls with edge-case strings and amounts, tied start times and skewed keys.

    One phone number and one agent each appear in about a third of the calls.
    """
    rng = random.Random(seed)
    agent_ids = [*EDGE_CASE_TEXTS, *(f"AGT_{number}" for number in range(1, 21))]
    phone_numbers = [
        "+91 00000-00001",
        "०००००००००२",
        "12345",
        *(f"{number:010d}" for number in range(count // 10)),
    ]
    calls = []
    for i in range(count):
        start = datetime(2025, 3, 9) + timedelta(
            days=rng.choice([0, 0, 1, 2, 9, 21, 29]),
            minutes=rng.choice([0, 1, 2, 30, 60, 150, 151, 181, 390, 1439]),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        amount = rng.choice(
            [
                None,
                None,
                0.0,
                -40.25,
                0.01,
                1999.99,
                23456789.5,
                float("nan"),
                float("inf"),
            ]
        )
        calls.append(
            make_call(
                f"CALL_{3 * i}",
                start,
                rng.choice([-86400, 0, 30, 60, 120, 1800, 200_000]),
                agent_id="AGT_0" if rng.random() < 1 / 3 else rng.choice(agent_ids),
                customer_phone=(
                    "" if rng.random() < 1 / 3 else rng.choice(phone_numbers)
                ),
                call_outcome=rng.choice(
                    [*schema.OUTCOMES, *schema.OUTCOMES, "Connected"]
                ),
                language=rng.choice([*schema.LANGUAGES, *schema.LANGUAGES, "", "a,\n"]),
                disposition_code=rng.choice(
                    [*schema.DISPOSITION_CODES, *EDGE_CASE_TEXTS]
                ),
                amount_promised=amount or 0.0,
                is_amount_imputed=amount is None,
                retry_flag=rng.random() < 0.8,
            )
        )
    return calls


def to_arrow_table(rows, spark_schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_raw_df(spark, records):
    return spark.createDataFrame(
        to_arrow_table(add_ingestion_metadata(records), schema.RAW_CALLS_SCHEMA),
        schema.RAW_CALLS_SCHEMA,
    )


def make_calls_df(spark, calls):
    return spark.createDataFrame(
        to_arrow_table(calls, schema.CALLS_SCHEMA), schema.CALLS_SCHEMA
    )


def write_parquet(path, rows, spark_schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, spark_schema), path)


def write_dataset(dataset_dir, **tables):
    """Write a Parquet dataset from lists of rows. Omitted tables are written empty."""
    schemas = {
        "raw_calls": schema.RAW_CALLS_SCHEMA,
        "call_files": schema.CALL_FILES_SCHEMA,
        "call_feed": schema.CALL_FEED_SCHEMA,
        "stored_calls": schema.CALLS_SCHEMA,
        "ingestion_log": schema.INGESTION_LOG_SCHEMA,
    }
    for table_name, spark_schema in schemas.items():
        write_parquet(
            f"{dataset_dir}/{table_name}.parquet",
            tables.get(table_name, []),
            spark_schema,
        )
    return str(dataset_dir)


def write_edge_case_dataset(dataset_dir):
    """Write a dataset of dirty records, malformed JSON and edge-case calls."""
    records = generate_dirty_records(600)
    messages = to_feed_messages(generate_dirty_records(200, seed=3))
    bodies = [
        "[" + ",".join(message["payload"] for message in messages[i : i + 4]) + "]"
        for i in range(0, 200, 4)
    ]
    bodies += [
        None,
        "",
        "[]",
        '{"error": "busy"}',
        '[1, "x", null, [], {"Language": NaN}]',
        bodies[0],
    ]
    runs = [
        dict(
            zip(
                schema.INGESTION_LOG_SCHEMA.names,
                (run_id, ARRIVAL_TIME + timedelta(hours=run_id), 9, 4, 5),
            )
        )
        for run_id in (3, 17, 18, 2000)
    ]
    return write_dataset(
        dataset_dir,
        raw_calls=random.Random(0).sample(records, len(records)),
        call_files=[
            {
                "file_id": i - 3,
                "file_name": "calls.json",
                "received_at": ARRIVAL_TIME,
                "body": body,
            }
            for i, body in enumerate(bodies)
        ],
        call_feed=messages + messages[::7],
        stored_calls=generate_edge_case_calls(600),
        ingestion_log=runs,
    )
