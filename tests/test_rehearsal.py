import json
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql.functions import count_if, desc

from ringledger.operators import sampling
from ringledger.operators.enrichment import enrich, to_records
from ringledger.operators.validation import validate_and_filter, to_string_fields
from ringledger.rehearsal import batches, faults, queries
from ringledger.schema import RECORD_FIELDS
from ringledger.sources.tables import raw_calls, stored_calls
from tests.comparing import rows
from tests.samples import make_calls_df, generate_edge_case_calls


def collect_by_key(df, key):
    return {row[key]: row.asDict() for row in df.collect()}


def changes(before, after):
    return {
        field: after[field]
        for field in before
        if field in after and repr(before[field]) != repr(after[field])
    }


@pytest.mark.parametrize("count", [0, 6, 1000, 3_000_000])
def test_sample_counts_are_exact_for_any_input_size(spark, count):
    df = spark.range(count)
    sample_fractions = {"none": Fraction(0), "some": Fraction(1, 7), "all": Fraction(1)}
    conditions = sampling.exact_sample_conditions(df, ["id"], sample_fractions, seed=1)
    assert rows(df.agg(*map(count_if, conditions.values()))) == [(0, count // 7, count)]


def test_probabilistic_fault_injection_approximates_rate_and_supports_streaming(spark):
    duplicated_df = faults.inject_duplicates(spark.range(100_000), ["id"], exact=False)
    assert duplicated_df.count() == pytest.approx(105_000, abs=300)
    assert faults.inject_duplicates(
        spark.readStream.format("rate").load(), ["value"], exact=False
    ).isStreaming


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(300)
    repartitioned_df = df.orderBy(desc("id")).repartition(7)
    for operator in (faults.inject_duplicates, sampling.with_random_position):
        assert rows(operator(df, ["id"], seed=1)) == rows(
            operator(repartitioned_df, ["id"], seed=1)
        )
        assert rows(operator(df, ["id"], seed=1)) != rows(operator(df, ["id"], seed=2))


def test_inject_duplicates_adds_one_exact_copy_per_sampled_row(spark, dataset):
    calls = list(map(repr, rows(stored_calls(spark, dataset))))
    row_counts = Counter(map(repr, rows(queries.inject_duplicates(spark, dataset))))
    assert list(row_counts) == calls
    assert Counter(row_counts.values()) == {
        2: len(calls) // 20,
        1: len(calls) - len(calls) // 20,
    }


def test_inject_missing_nulls_one_field_in_one_seventh_of_rows(spark, dataset):
    before = collect_by_key(stored_calls(spark, dataset), "call_id")
    after = collect_by_key(queries.inject_missing(spark, dataset), "call_id")
    diff_counts = Counter(
        tuple(changes(before[key], after[key]).items()) for key in before
    )
    assert diff_counts.pop(()) == len(before) - len(before) // 7
    assert set(diff_counts) == {((field, None),) for field in faults.BLANKABLE_FIELDS}


def test_inject_malformed_overwrites_only_flagged_start_times(spark, dataset):
    before = collect_by_key(raw_calls(spark, dataset), "ingest_seq")
    after = collect_by_key(queries.inject_malformed(spark, dataset), "ingest_seq")
    assert sum(row["is_injected"] for row in after.values()) == len(before) // 35
    for key, row in before.items():
        expected = (
            row | {"start_time": "NOT-A-DATE"} if after[key]["is_injected"] else row
        )
        assert changes(expected, after[key]) == {}


def test_shuffle_rows_is_permutation_uncorrelated_with_ingestion_order(spark, dataset):
    shuffled_df = queries.shuffle_rows(spark, dataset)
    records = rows(raw_calls(spark, dataset), "ingest_seq", *RECORD_FIELDS)
    assert rows(shuffled_df.drop("new_position")) == records
    assert rows(shuffled_df, "new_position") == [
        (position,) for position in range(len(records))
    ]
    assert abs(shuffled_df.corr("ingest_seq", "new_position")) < 0.1


def test_synthetic_records_are_valid_and_within_expected_ranges(spark, dataset):
    records_df = batches.synthesize_records(
        stored_calls(spark, dataset).select("call_id")
    )
    calls_pdf = enrich(
        validate_and_filter(to_string_fields(records_df), order=["call_id"])
    ).toPandas()
    assert len(calls_pdf) == stored_calls(spark, dataset).count()
    assert calls_pdf.call_duration_seconds.between(30, 600).all()
    assert calls_pdf.call_date.between(date(2024, 6, 1), date(2024, 6, 30)).all()
    assert calls_pdf.customer_phone.str.fullmatch(r"9\d{9}").all()
    assert (
        calls_pdf.amount_promised[~calls_pdf.is_amount_imputed]
        .between(500, 50_000)
        .all()
    )
    assert calls_pdf.is_amount_imputed.mean() == pytest.approx(0.3, abs=0.05)
    assert list(
        calls_pdf[
            ["agent_id", "call_outcome", "language", "disposition_code"]
        ].nunique()
    ) == [20, 4, 3, 5]


def test_noisy_batch_is_valid_json_with_expected_faults(spark, tmp_path):
    clean_df = to_records(make_calls_df(spark, generate_edge_case_calls(700)))
    batch_dir = tmp_path / "batch"
    batches.write_noisy_batch(clean_df, str(batch_dir), records_per_file=(60, 60))
    paths = sorted(
        batch_dir.glob("*/part-*"),
        key=lambda path: int(path.parent.name.partition("=")[2]),
    )
    written_records = [
        record for path in paths for record in json.loads(path.read_text())
    ]
    records_by_id = {record["call_id"]: record for record in written_records}

    assert (len(paths), len(written_records), len(records_by_id)) == (12, 735, 700)
    assert all(record == records_by_id[record["call_id"]] for record in written_records)
    assert Counter(len(record) for record in records_by_id.values()) == {
        10: 600,
        9: 100,
    }
    assert Counter(
        str(changes(row, records_by_id[key]))
        for key, row in collect_by_key(clean_df, "call_id").items()
    ) == {
        "{}": 680,
        "{'start_time': 'NOT-A-DATE'}": 20,
    }
    assert rows(batches.read_batch(spark, str(batch_dir)), "record_no", "call_id") == [
        (i, record["call_id"]) for i, record in enumerate(written_records)
    ]


def test_noisy_batch_round_trip_preserves_amounts(spark, dataset):
    clean_df = to_records(stored_calls(spark, dataset))
    noisy_df = queries.noisy_test_batch(spark, dataset)
    assert rows(noisy_df.select("call_id", "amount_promised").distinct()) == rows(
        clean_df, "call_id", "amount_promised"
    )
