import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringledger.llm import queries
from ringledger.llm.cli import main
from tests.llm.samples import read_rows


@pytest.fixture
def run(spark, small_dataset, tmp_path):
    """Run a CLI command, by default on the sample documents, and return its output path."""

    def run_command(name, *options, source=f"{small_dataset}/documents.parquet"):
        main([name, str(source), str(tmp_path / name), *map(str, options)])
        return tmp_path / name

    return run_command


def read(path):
    return pq.read_table(path).to_pylist()


def test_inference_commands_use_saved_models(run, small_dataset):
    french_docs = read(
        run("identify-languages", "--model", run("learn-languages"), "--keep", "fr")
    )
    assert len(french_docs) > 10 and sum(
        row["lang"] == "fr" for row in french_docs
    ) > 0.9 * len(french_docs)
    model_path = run("learn-toxicity", "--labels", f"{small_dataset}/labels.parquet")
    predictions = {
        row["doc_id"]: row["is_toxic"]
        for row in read(run("score-toxicity", "--model", model_path))
    }
    labels = read_rows(small_dataset, "labels")
    assert any(predictions.values()) and sum(
        predictions[row["doc_id"]] == row["toxic"] for row in labels
    ) > 0.9 * len(labels)


def test_commands_can_be_chained(run):
    mixed_path = run(
        "mix",
        "--token-share",
        0.2,
        "--weights",
        json.dumps({"lang": {"en": 1}}),
        source=run("fingerprint"),
    )
    sequences = read(
        run(
            "pack",
            "--tokenizer",
            queries.tokenizer_path(),
            "--end-id",
            0,
            "--length",
            512,
            source=mixed_path,
        )
    )
    assert {(row["lang"], len(row["fingerprint"])) for row in read(mixed_path)} == {
        ("en", 128)
    }
    assert {doc_id for row in sequences for doc_id in row["doc_ids"]} == {
        row["doc_id"] for row in read(mixed_path)
    }
    assert max(len(row["ids"]) for row in sequences) == 4 * 512


def test_drops_duplicates_and_reports_secrets_without_their_values(run, tmp_path):
    # The password is a dummy value.
    texts = ["a b c", "a  b c", "A, b, c!", "password = zzzzzzzz"]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "given.parquet"
    )
    exact_dedup_path = run("drop-exact-copies", source=tmp_path / "given.parquet")
    near_dedup_path = run("drop-near-copies", source=exact_dedup_path)
    assert [
        sorted(row["doc_id"] for row in read(path))
        for path in (exact_dedup_path, near_dedup_path)
    ] == [[0, 2, 3], [0, 3]]
    (finding,) = read(run("find-secrets", source=near_dedup_path))
    assert finding == dict(
        doc_id=3,
        kind="assign",
        start=0,
        end=19,
        novelty=finding["novelty"],
        value_start=11,
    )


def test_convert_arc_writes_warc_file(run, tmp_path):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.arc").write_text(
        "filedesc://a.arc 0.0.0.0 20080101000000 text/plain 8\n1 0 test\n"
    )
    (summary,) = read(
        run(
            "convert-arc", "--warc-folder", tmp_path / "warc", source=tmp_path / "crawl"
        )
    )
    assert summary["damage"] is None and len(list(tmp_path.glob("warc/*.warc.gz"))) == 1


def test_existing_output_is_not_overwritten(run, small_dataset):
    windows_path = run("format-chats", source=f"{small_dataset}/conversations.parquet")
    with pytest.raises(SystemExit):
        run("format-chats")
    conv_ids = {row["conv_id"] for row in read_rows(small_dataset, "conversations")}
    assert {row["conv_id"] for row in read(windows_path)} == conv_ids
