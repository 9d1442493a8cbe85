import csv
import gzip
import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from ringledger.analytics import reports
from ringledger.functions.measures import percent
from ringledger.plans import load, publish, queries
from ringledger.sources import exports
from tests.comparing import rows
from tests.samples import EDGE_CASE_TEXTS, make_call, make_calls_df


def store_calls(store, calls):
    with store.update() as update:
        update.replace(load.CALLS, make_calls_df(store.spark, calls))


def exported_files(export_dir):
    return sorted(Path(export_dir).rglob("part-*"))


def read_with_csv_module(export_dir):
    records = []
    for path in exported_files(export_dir):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_percentages_are_rounded_from_exact_ratio(spark):
    cases = {
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (5, 5): 100.0,
        (0, 0): None,
    }
    row = (
        spark.range(1)
        .select(
            *(
                percent(lit(numerator), lit(denominator))
                for numerator, denominator in cases
            )
        )
        .first()
    )
    assert list(row) == list(cases.values())


def test_mean_amounts_are_exact_and_exclude_imputed_values(spark):
    cases = {
        "half": ([1.0, 1.01], 1.01),
        "negative half": ([-1.0, -1.01], -1.01),
        "just under half": ([1.0, 1.009999], 1.0),
        "real zero": ([None, 0.0, 100.0], 50.0),
        "not finite": ([float("nan"), float("-inf"), 7.0], 7.0),
        "nothing": ([None], None),
        "large ones cancel": ([1e15, -999999999999999.0, 0.01, 0.04], 0.26),
        "negative and large": ([-1e20, 1e20, -1.0, -0.02], -0.26),
        "just under a negative half": ([-1.0, -1.009999], -1.0),
        "large": ([3e23, 1e23], 2e23),
        "huge": ([1e300, 3e300], 2e300),
    }
    calls = [
        make_call(
            f"{name}{i}",
            duration_bucket=name,
            amount_promised=amount or 0.0,
            is_amount_imputed=amount is None,
        )
        for name, (amounts, _) in cases.items()
        for i, amount in enumerate(amounts)
    ]
    report_df = reports.duration_bucket_analysis(
        reports.compute_call_metrics(make_calls_df(spark, calls))
    )
    means = dict(rows(report_df, "duration_bucket", "avg_amount_promised"))
    assert means == {name: mean for name, (_, mean) in cases.items()}


def test_publish_overwrites_reports_with_sorted_csv_files(store, tmp_path):
    reports_dir = tmp_path / "new" / "reports"
    store_calls(store, [])
    publish.publish_reports(store, str(reports_dir))
    assert (
        reports_dir / "q5_call_volume_by_date.csv"
    ).read_text() == "call_date,total_calls,connected\n"
    assert publish.read_reports(store.spark, str(reports_dir)).count() == 0

    (reports_dir / "notes.txt").write_text("not ours")
    calls = [
        make_call("a", agent_id="", amount_promised=23456789.5),
        make_call("b", seconds=5, is_amount_imputed=True),
    ]
    store_calls(store, calls)
    publish.publish_reports(store, str(reports_dir))
    assert (reports_dir / "q3_long_calls_analysis.csv").read_text().splitlines() == [
        "duration_bucket,total_calls,pct_of_total,avg_amount_promised",
        "short,1,50.0,",
        "medium,1,50.0,23456789.5",
    ]
    assert (reports_dir / "q4_top_agents.csv").read_text().splitlines()[1:] == [
        "AGT_1,1,1,0,0,0",
        '"",1,1,0,0,0',
    ]
    assert {path.stem for path in reports_dir.glob("[!.]*")} == {
        "notes",
        *publish.REPORT_FILES,
    }


def test_csv_export_round_trips_edge_case_strings(spark, tmp_path):
    publish.export_calls_csv(
        make_calls_df(spark, [make_call("earlier")]), str(tmp_path)
    )
    texts = (*EDGE_CASE_TEXTS, "lone\rreturn", "nul\0byte")
    exported_df = publish.export_calls_csv(
        make_calls_df(spark, [make_call(text) for text in texts]), str(tmp_path)
    )
    records = read_with_csv_module(tmp_path)
    assert sorted(record["call_id"] for record in records) == sorted(texts)
    assert [text for (text,) in rows(exported_df, "call_id")] == sorted(texts)
    assert {(record["start_time_ist"], record["retry_flag"]) for record in records} == {
        ("2025-03-03 10:00:00+05:30", "0")
    }


def test_missing_amount_is_exported_as_explicit_null(spark, tmp_path):
    publish.export_records_json(
        make_calls_df(spark, [make_call("a", is_amount_imputed=True)]), str(tmp_path)
    )
    record = json.loads("".join(path.read_text() for path in exported_files(tmp_path)))
    assert record["amount_promised"] is None
    assert record["retry_flag"] is False
    assert record["start_time"] == "2025-03-03T04:30:00"


def test_run_sql_overwrites_output_and_leaves_no_temp_view(spark, store, tmp_path):
    store_calls(store, [make_call("a"), make_call("b")])
    publish.run_sql(store, "SELECT call_id FROM calls", str(tmp_path), "answer")
    publish.run_sql(
        store,
        "SELECT count(*), sum(amount_promised) * 1e6 AS `a.b` FROM calls",
        str(tmp_path),
        "answer",
    )
    assert read_with_csv_module(tmp_path / "answer") == [
        {"count(1)": "2", "a.b": "200000000.0"}
    ]
    assert not spark.catalog.tableExists("calls")


@pytest.mark.parametrize(
    "command",
    [
        "INSERT INTO calls SELECT * FROM calls",
        "INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM calls",
        "WITH c AS (SELECT * FROM calls) INSERT OVERWRITE DIRECTORY '{}' USING parquet SELECT * FROM c",
        "CREATE TABLE copy USING parquet LOCATION '{}' AS SELECT * FROM calls",
    ],
)
def test_run_sql_rejects_write_statements(store, tmp_path, command):
    store_calls(store, [make_call("a")])
    with pytest.raises(AnalysisException):
        publish.run_sql(
            store, command.format(tmp_path / "written"), str(tmp_path), "answer"
        )
    assert store.read(load.CALLS).count() == 1 and not (tmp_path / "written").exists()


@pytest.mark.parametrize(
    ("sql", "header", "expected"),
    [
        (
            r"VALUES (NULL), (''), (r'\N') AS lone(text); ",
            "text",
            [(None,), ("",), (r"\N",)],
        ),
        ("SELECT NULL AS x -- nothing", "x", [(None,)]),
        ("SELECT 1 AS a, 2 AS a, NULL AS b", "a,a,b", [(1, 2, None)]),
        (
            "SELECT collect_set(call_id) AS ids, named_struct('n', int(NULL)) AS s, x'0aff' AS raw FROM calls",
            "ids,s,raw",
            [('["a"]', '{"n":null}', "0AFF")],
        ),
        (
            "SELECT start_time_ist AS at, timestamp_micros(123456) AS instant FROM calls",
            "at,instant",
            [
                (
                    datetime(2025, 3, 9, 2, 30, 0, 123456),
                    datetime.fromtimestamp(0.123456),
                )
            ],
        ),
    ],
)
def test_run_sql_exports_results_without_data_loss(
    spark, store, tmp_path, sql, header, expected
):
    store_calls(store, [make_call("a", "2025-03-09T02:30:00.123456")])
    result_df = publish.run_sql(store, sql, str(tmp_path), "answer")
    assert {
        path.read_text().splitlines()[0] for path in exported_files(tmp_path / "answer")
    } == {header}
    assert (
        rows(exports.read_csv(spark, str(tmp_path / "answer"), result_df.schema))
        == expected
    )


def test_export_archives_previous_version_and_does_not_overwrite_other_data(
    spark, tmp_path
):
    for start in (1, 2):
        exports.export_csv(spark.range(start, start + 1), str(tmp_path / "numbers"))
    assert read_with_csv_module(tmp_path / "numbers") == [{"id": "2"}]
    assert read_with_csv_module(tmp_path / "_superseded") == [{"id": "1"}]
    with pytest.raises(FileExistsError):
        exports.export_csv(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    "export", [publish.export_calls_csv, publish.export_records_json]
)
def test_compressed_export_replaces_uncompressed_with_same_content(
    spark, tmp_path, export
):
    calls_df = make_calls_df(spark, [make_call(text) for text in EDGE_CASE_TEXTS])
    export_dir = tmp_path / "calls"
    expected = rows(export(calls_df, str(export_dir)))
    uncompressed_contents = [path.read_bytes() for path in exported_files(export_dir)]
    assert rows(export(calls_df, str(export_dir), compress=True)) == expected
    assert [
        gzip.decompress(path.read_bytes()) for path in exported_files(export_dir)
    ] == uncompressed_contents


def test_published_exports_meet_minimum_compression_ratio(store, tmp_path):
    store_calls(store, [make_call(f"call {i}") for i in range(2000)])
    counts_df = queries._publish_and_count_exports(store, str(tmp_path), 1)
    assert dict(rows(counts_df, "output_name", "data_rows")) == {
        "agent_days": 1,
        "calls_csv": 2000,
        "calls_json": 2000,
    }
    for name in ("calls_csv", "calls_json"):
        compressed_bytes = b"".join(
            path.read_bytes() for path in exported_files(tmp_path / name)
        )
        assert 4 * len(compressed_bytes) < len(gzip.decompress(compressed_bytes))
