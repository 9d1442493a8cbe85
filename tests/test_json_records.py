"""Tests for parsing JSON files and feed messages. All bodies and payloads, including corrupted ones, are synthetic."""

import gzip
import json
import random
from datetime import date

from pyspark.sql.functions import bool_and, count, when

from ringledger.quality.profiling import schema_drift
from ringledger.schema import CALL_FEED_SCHEMA, CALL_FILES_SCHEMA
from ringledger.sources import json_records
from tests.comparing import sort_rows, rows
from tests.samples import ARRIVAL_TIME, to_arrow_table

NUMBER_LITERALS = (
    "1.10",
    "1.1",
    "9876543210.0",
    "1e3",
    "1E+3",
    "1e999",
    "-0",
    "-0.0",
    "0",
    "-12",
    "7" * 1200,
)


def make_files_df(spark, bodies):
    files = [
        {"file_id": i, "file_name": "f", "received_at": ARRIVAL_TIME, "body": body}
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(to_arrow_table(files, CALL_FILES_SCHEMA))


def make_feed_df(spark, payloads):
    messages = [
        {"message_id": i, "received_at": ARRIVAL_TIME, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    return spark.createDataFrame(to_arrow_table(messages, CALL_FEED_SCHEMA))


def parse_call_ids(spark, body):
    records_df = json_records.select_delivered_records(
        json_records.parse_deliveries(make_files_df(spark, [body]))
    )
    return [call_id for _, call_id in rows(records_df, "record_no", "call_id")]


def test_file_must_be_single_valid_json_array(spark):
    readable = ["[]", ' \n[{"a": NaN}, NaN]\n', '[{"a": "Infinity INF"}]']
    unreadable = [
        None,
        "",
        "null",
        '{"call_id": "a"}',
        '"[1]"',
        '[{"call_id": "a"}',
        '[{"call_id": "a"},]',
        "[1] trailing",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[1],2]",
        "[{'call_id': 'a'}]",
        '[{"a": Infinity}]',
        '[{"a": -INF}]',
        '[{"a": 01}]',
        '[{"a": "raw\ttab"}]',
    ]
    parsed_df = json_records.parse_deliveries(
        make_files_df(spark, unreadable + readable)
    )
    assert rows(
        json_records.select_unreadable_files(parsed_df), "file_id", "body"
    ) == list(enumerate(unreadable))
    assert json_records.select_delivered_records(parsed_df).count() == 3


def get_reference_array_length(body):
    def reject_non_nan_constant(constant):
        if constant != "NaN":
            raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_non_nan_constant)
    except ValueError:
        return None
    return len(value) if isinstance(value, list) else None


def test_matches_stdlib_parser_on_fuzzed_files(spark):
    rng = random.Random(11)
    valid_body = r'[{"call_id": "a\"\u00e9", "n": [-1.5e3, {}], "amount_promised": NaN}, null, "{}", {"retry_flag": true}]'
    fuzz_tokens = [
        *'[]{}",:\\ \n\t\f0-+.eN/\0',
        "",
        "",
        "",
        "NaN",
        "Infinity",
        "null",
        "\N{BYTE ORDER MARK}",
    ]
    bodies = []
    for _ in range(4000):
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fuzz_tokens)
                + body[offset + rng.choice([0, 0, 1, 3]) :]
            )
        bodies.append(body)

    parsed_df = json_records.parse_deliveries(make_files_df(spark, bodies))
    lengths_df = parsed_df.groupBy("file_id").agg(
        when(bool_and("is_readable"), count("record_no"))
    )
    assert {bodies[file_id]: length for file_id, length in lengths_df.collect()} == {
        body: get_reference_array_length(body) for body in bodies
    }


def test_extracts_field_values_as_strings(spark):
    cases = {
        '{"call_id": " a\\n\\u00e9\\ud83d\\ude00 "}': " a\né😀 ",
        '{"call_id": 123456789012345678901234567890}': "123456789012345678901234567890",
        **{
            f'{{"a": "x\\"1.0", "call_id": {number} }}': number
            for number in NUMBER_LITERALS
        },
        '{"call_id": [1.10,{"2.50":-0},"3.0",-7]}': '[1.10,{"2.50":-0},"3.0",-7]',
        '{"call_id": true}': "true",
        '{"call_id": NaN}': "NaN",
        '{"call_id": {"k":[1]}}': '{"k":[1]}',
        '{"call_id": null}': None,
        '{"Call_Id": "a", "line": {"call_id": "b"}}': None,
        '{"call_id": "a", "call_id": "b"}': "b",
        '{"call_id": "a", "call_id": null}': None,
        '{"call\\u005fid": "escaped key"}': "escaped key",
    }
    assert parse_call_ids(spark, f"[{','.join(cases)}]") == list(cases.values())
    parsed_df = json_records.parse_messages(make_feed_df(spark, cases))
    assert rows(parsed_df, "message_id", "call_id") == list(enumerate(cases.values()))


def test_parses_very_long_keys_and_numbers(spark):
    long_key = "k" * 60_000
    payloads = [
        f'{{"{long_key}": {{}}, "call_id": "a"}}',
        f'{{"n": {"9" * 1200}.5, "call_id": "b"}}',
        f'{{"call_id": {{"{long_key}":1}}}}',
    ]
    expected = ["a", "b", f'{{"{long_key}":1}}']
    assert parse_call_ids(spark, f"[{','.join(payloads)}]") == expected
    feed_df = make_feed_df(
        spark, [*payloads, f'{{"{long_key}\\x": 1, "call_id": "c"}}']
    )
    assert rows(json_records.parse_messages(feed_df), "message_id", "call_id") == list(
        enumerate([*expected, None])
    )
    drift_df = schema_drift(make_files_df(spark, []), feed_df).filter("NOT is_expected")
    assert rows(drift_df, "json_key", "json_type") == [
        (long_key, "object"),
        ("n", "number"),
    ]


def make_nested_json(depth, innermost):
    return (
        '[{"k":' * (depth // 2)
        + "[" * (depth % 2)
        + innermost
        + "]" * (depth % 2)
        + "}]" * (depth // 2)
    )


def test_parses_deeply_nested_json(spark):
    values = [
        make_nested_json(depth, r'[1.10,"é ]}\"\\",null]')
        for depth in (898, 899, *range(996, 1002), 50_000)
    ]
    payloads = [
        f'{{"extra": {value}, "call_id": {value}, "{"k" * 60_000}": 1}}'
        for value in values[::4]
    ]
    payloads += [
        '{"extra": %s, "call_id": %s}' % (value, value.replace(":", ":\n"))
        for value in values
    ]
    expected = values[::4] + values
    bodies = [f"[0, {payload}]" for payload in payloads]
    records_df = json_records.select_delivered_records(
        json_records.parse_deliveries(make_files_df(spark, bodies))
    )
    assert rows(records_df.filter("call_id IS NOT NULL"), "file_id", "call_id") == list(
        enumerate(expected)
    )
    parsed_df = json_records.parse_messages(make_feed_df(spark, payloads))
    assert rows(parsed_df, "message_id", "call_id") == list(enumerate(expected))
    drift_df = schema_drift(
        make_files_df(spark, bodies), make_feed_df(spark, payloads)
    ).filter("json_key = 'extra'")
    assert [row[2:4] for row in rows(drift_df)] == [("array", len(payloads))] * 2


def test_detects_malformed_json_at_any_depth(spark):
    malformed_values = [
        "1,",
        "Infinity",
        "[1}",
        '"raw\ttab"',
        r'"\x"',
        "01",
        "1 2",
        "'a'",
        '"open',
        "",
    ]
    bodies = [make_nested_json(3000, value) for value in malformed_values] + [
        make_nested_json(3000, "1")[:-1],
        make_nested_json(3000, "1") + ',"more":[]',
    ]
    parsed_df = json_records.parse_deliveries(
        make_files_df(spark, [*bodies, make_nested_json(3000, "NaN")])
    )
    assert rows(json_records.select_unreadable_files(parsed_df), "file_id") == [
        (file_id,) for file_id in range(len(bodies))
    ]


def test_non_object_elements_keep_position_and_have_null_fields(spark):
    assert parse_call_ids(
        spark, '[0, null, "x", [{"call_id": "a"}], {"call_id": "b"}]'
    ) == [None] * 4 + ["b"]
    assert parse_call_ids(spark, r'["{\"call_id\": \"a\"}", {"call_id": "b"}]') == [
        None,
        "b",
    ]


def test_message_must_be_single_valid_json_object(spark):
    unreadable = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '"{}"',
        '{"call_id": "a"',
        '{"call_id": "a"} x',
        "{}{}",
        "{},{}",
    ]
    parsed_df = json_records.parse_messages(make_feed_df(spark, [" {} ", *unreadable]))
    assert rows(parsed_df, "message_id", "is_readable", "call_id") == [
        (i, i == 0, None) for i in range(11)
    ]


def test_read_folder_discovers_all_files_and_assigns_file_ids(spark, tmp_path):
    input_dir = tmp_path / "in box+1"
    (input_dir / "file_id=7").mkdir(parents=True)
    bodies = {
        "10-b.json": "[\n1\n]",
        "-2.json": "[",
        "file_id=7/part-3.txt": "x",
        "top 50%.json": "",
        "9.json": "",
    }
    for name, body in bodies.items():
        (input_dir / name).write_text(body)
    (input_dir / "11.json.gz").write_bytes(gzip.compress(b"[2]"))
    for name in ("_SUCCESS", ".hidden", "file_id=7/empty.txt"):
        (input_dir / name).touch()
    records_df, unreadable_df = json_records.read_folder(spark, str(input_dir))
    assert rows(records_df, "file_id", "file_name") == [
        (10, "10-b.json"),
        (11, "11.json.gz"),
    ]
    _, *expected_unreadable = zip([10, -2, 7, None, 9], bodies, bodies.values())
    assert rows(unreadable_df) == sort_rows(
        [*expected_unreadable, (7, "file_id=7/empty.txt", "")]
    )


def test_schema_drift_reports_source_json_types(spark):
    body = r"""[{"a": NaN, "b": "NaN", "c": "{}", "d": {"x": 1, "x": 2}, "e": 1, "e": [], "": null}, "{\"f\": 1}"]"""
    feed_df = make_feed_df(spark, ['{"retry_flag": true}', '{"h": 1'])
    drift_df = schema_drift(make_files_df(spark, [body, '[{"g": 1}] x']), feed_df)
    expected_types = {
        "a": "number",
        "b": "string",
        "c": "string",
        "d": "object",
        "e": "array",
        "": "null",
    }
    assert rows(drift_df) == sort_rows(
        [
            ("call_files", key, json_type, 1, False, date(2025, 3, 9))
            for key, json_type in expected_types.items()
        ]
        + [("call_feed", "retry_flag", "boolean", 1, True, date(2025, 3, 9))]
    )
