import csv
import json
from pathlib import Path

from ringledger.cli import main
from ringledger.schema import CALL_FEED_SCHEMA, RAW_CALLS_SCHEMA
from tests.samples import (
    to_feed_messages,
    add_ingestion_metadata,
    make_record,
    write_parquet,
)


def read_csv(*paths):
    return [
        row for path in paths for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_profile_and_load_report_same_accepted_count_for_parquet(
    spark, small_dataset, tmp_path, capsys
):
    records_path = f"{small_dataset}/raw_calls.parquet"
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "output")
    main(["profile", records_path, output_dir, "summary"])
    (expected,) = read_csv(*Path(output_dir, "summary").glob("part-*"))
    main(["create", store_dir])
    main(["load", records_path, store_dir, "--format", "parquet", "--append"])
    assert f"accepted: {expected['records_accepted']}\n" in capsys.readouterr().out


def test_json_export_reflects_feed_and_upserted_corrections(spark, tmp_path):
    feed_dir, corrections_path, store_dir, output_dir = (
        str(tmp_path / name) for name in ("feed", "fixes.parquet", "store", "output")
    )
    corrected_record = make_record(start_time="2025-05-07T09:01:00")
    write_parquet(
        f"{feed_dir}/0.parquet",
        to_feed_messages(add_ingestion_metadata([make_record()])),
        CALL_FEED_SCHEMA,
    )
    write_parquet(
        corrections_path, add_ingestion_metadata([corrected_record]), RAW_CALLS_SCHEMA
    )
    main(["watch", feed_dir, store_dir, "--feed", "--files-per-batch", "1"])
    main(["upsert", corrections_path, store_dir])
    main(["compact", store_dir])
    main(["export", store_dir, output_dir, "--format", "json"])
    exported_record = json.loads(
        "".join(path.read_text() for path in Path(output_dir).glob("part-*"))
    )
    assert exported_record == corrected_record | {
        "amount_promised": 750.5,
        "retry_flag": False,
    }


def test_end_to_end_from_generated_files_to_reports(spark, tmp_path, capsys):
    input_dir, store_dir, output_dir = (
        str(tmp_path / name) for name in ("inbox", "store", "output")
    )
    main(["generate", input_dir])
    main(["load", input_dir, store_dir, "--reports", output_dir])
    summary = dict(
        line.strip().split(": ") for line in capsys.readouterr().out.splitlines()[1:]
    )
    assert summary["read"] == "525"
    accepted_count = int(summary["accepted"])
    assert 500 - 71 - 14 <= accepted_count <= 500 - 71

    language_report = read_csv(Path(output_dir, "q1_connect_rate_by_language.csv"))
    assert sum(int(row["total_calls"]) for row in language_report) == accepted_count

    main(["inspect", store_dir])
    assert f"calls: {accepted_count} rows" in capsys.readouterr().out

    main(["analyze", store_dir, output_dir, "agent-scorecard"])
    main(
        [
            "sql",
            store_dir,
            output_dir,
            "rejects",
            "SELECT DISTINCT reason FROM rejected_records",
        ]
    )
    main(["export", store_dir, f"{output_dir}/calls"])
    for name, expected_count in (
        ("agent-scorecard", 20),
        ("rejects", 3),
        ("calls", accepted_count),
    ):
        assert len(read_csv(*Path(output_dir, name).glob("part-*"))) == expected_count
