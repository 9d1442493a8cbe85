from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, lit

from ringledger.functions.parsing import parse_amount, parse_flag, parse_timestamp
from ringledger.operators import validation
from ringledger.operators.dedup import DuplicateKeyError, keep_latest, require_unique
from ringledger.operators.repair import normalize_formatting
from ringledger.schema import REQUIRED_FIELDS
from tests.comparing import compute_expected_reasons, rows
from tests.samples import generate_dirty_records, make_raw_df, make_record

# The malformed values in this file are synthetic test data.
MALFORMED_RECORD = make_record(start_time="NOT-A-DATE")


def collect_reject_reasons(spark, records, **options):
    validated_df = validation.validate(
        make_raw_df(spark, records).repartition(3), **options
    )
    return [reason for _, reason in rows(validated_df, "ingest_seq", "reason")]


def parse_texts(spark, parser, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(df.select("text", parser(col("text"))).collect())


def test_parse_timestamp(spark):
    valid = {
        "2025-05-07T09:08:05": datetime(2025, 5, 7, 9, 8, 5),
        "2025-5-7t9:8:5": datetime(2025, 5, 7, 9, 8, 5),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "",
        "2025-05-07",
        "2025-05-07 09:08:05",
        "2025-05-07T09:08:05Z",
        "2025-05-07T09:08:05.5",
        "2025-02-29T09:08:05",
        "2025-05-07T24:00:00",
        "2025-05-07T23:59:60",
        "0000-05-07T09:08:05",
        "25-05-07T09:08:05",
        " 2025-05-07T09:08:05",
        "2025-05-07T09:08:05\n",
        "२०२५-05-07T09:08:05",
    ]
    assert parse_texts(
        spark, parse_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_amount(spark):
    valid = {"0": 0.0, "-12.50": -12.5, "1.2e+04": 12000.0, "1E-2": 0.01}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "+1",
        "01",
        "1.",
        ".5",
        "12,500",
        " 1",
        "1d",
        "0x10",
    ]
    assert parse_texts(
        spark, parse_amount, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_flag(spark):
    expected = {
        "true": True,
        "1": True,
        "false": False,
        "0": False,
        "True": None,
        "yes": None,
        "": None,
    }
    assert parse_texts(spark, parse_flag, expected) == expected


def test_only_amount_is_optional(spark):
    records = [
        make_record(**{field: None}) for field in (*REQUIRED_FIELDS, "amount_promised")
    ]
    assert collect_reject_reasons(spark, records) == ["missing_field"] * 9 + [None]


def test_accepts_empty_strings_and_end_time_before_start_time(spark):
    assert collect_reject_reasons(
        spark, [make_record(call_id="", agent_id="", end_time="1970-01-01T00:00:00")]
    ) == [None]


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (make_record(), make_record(), [None, "duplicate"]),
        (MALFORMED_RECORD, make_record(), ["bad_type", None]),
        (make_record(), MALFORMED_RECORD, [None, "duplicate"]),
        (make_record(), make_record(language=None), [None, "missing_field"]),
        (MALFORMED_RECORD, MALFORMED_RECORD, ["bad_type", "bad_type"]),
        (make_record(), make_record(call_id="call_1"), [None, None]),
    ],
)
def test_deduplicates_only_against_accepted_records(spark, first, second, expected):
    assert collect_reject_reasons(spark, [first, second]) == expected


def test_deduplicates_against_existing_ids(spark):
    existing_df = make_raw_df(spark, [make_record(), make_record(call_id="elsewhere")])
    records = [
        MALFORMED_RECORD,
        make_record(agent_id=None),
        make_record(),
        make_record(call_id="CALL_2"),
    ]
    assert collect_reject_reasons(spark, records, taken=existing_df) == [
        "duplicate",
        "missing_field",
        "duplicate",
        None,
    ]


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("taken", [["CALL_7"], ["CALL_0", "CALL_8"]])
def test_validation_handles_skewed_and_null_ids(spark, taken):
    records = generate_dirty_records(400) + [make_record(call_id=None)] * 40
    existing_df = make_raw_df(
        spark, [make_record(call_id=call_id) for call_id in taken]
    )
    assert collect_reject_reasons(
        spark, records, taken=existing_df
    ) == compute_expected_reasons(records, taken)


def test_validate_and_filter_matches_separate_steps(spark):
    raw_df = make_raw_df(spark, generate_dirty_records(200))
    assert rows(validation.validate_and_filter(raw_df)) == rows(
        validation.filter_accepted(validation.validate(raw_df))
    )


def test_to_string_fields_casts_types_and_adds_missing_columns(spark):
    typed_df = (
        make_raw_df(spark, [make_record()])
        .withColumn("retry_flag", lit(True))
        .drop("amount_promised")
    )
    validated_df = validation.validate(validation.to_string_fields(typed_df))
    assert rows(validated_df, "retry_flag", "amount_promised", "reason") == [
        ("true", None, None)
    ]


def test_keep_latest_compares_parsed_timestamps_and_keeps_first_on_tie(spark):
    start_times = [
        "2025-5-9T9:00:00",
        "2025-05-10T08:00:00",
        "2025-5-10T8:0:0",
        "later",
    ]
    latest_df = keep_latest(
        make_raw_df(spark, [make_record(start_time=start) for start in start_times])
    )
    assert rows(latest_df, "ingest_seq", "versions") == [(1, 3)]


def test_require_unique_rejects_duplicate_keys_and_ignores_nulls(spark):
    require_unique(
        make_raw_df(
            spark, [make_record(), make_record(call_id=None), make_record(call_id=None)]
        )
    )
    with pytest.raises(DuplicateKeyError, match="CALL_1") as exc_info:
        require_unique(
            make_raw_df(
                spark, [make_record(), MALFORMED_RECORD, make_record(call_id="")]
            )
        )
    assert rows(exc_info.value.repeats) == [("CALL_1", 2)]


def test_normalization_changes_only_formatting(spark):
    dirty_record = make_record(
        start_time="\N{NO-BREAK SPACE}2025-05-07 09:00:00Z\n",
        end_time="2025-05-07T09:02:00ZZ",
        call_outcome="CALLBAC\N{KELVIN SIGN}_REQUESTED\t",
        language=" mARATHI",
    )
    normalized_df = normalize_formatting(make_raw_df(spark, [dirty_record]))
    assert rows(
        normalized_df, "start_time", "end_time", "call_outcome", "language"
    ) == [
        (
            "2025-05-07T09:00:00",
            "2025-05-07T09:02:00Z",
            "CALLBAC\N{KELVIN SIGN}_REQUESTED",
            "Marathi",
        )
    ]
