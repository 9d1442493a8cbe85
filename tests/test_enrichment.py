from datetime import date, datetime, timedelta

from ringledger.operators.enrichment import enrich, convert_to_timezone, to_records
from ringledger.operators.validation import to_string_fields
from ringledger.schema import CALLS_SCHEMA
from tests.comparing import rows
from tests.samples import make_call, make_calls_df, make_raw_df, make_record


def collect_enriched_rows(spark, records, *columns):
    return [
        row[1:]
        for row in rows(
            enrich(make_raw_df(spark, records), keep=["ingest_seq"]),
            "ingest_seq",
            *columns
        )
    ]


def test_output_matches_calls_schema(spark):
    assert (
        enrich(make_raw_df(spark, [make_record()])).schema.toNullable() == CALLS_SCHEMA
    )


def test_medium_duration_bucket_includes_both_boundaries(spark):
    expected = [
        (-5, "short"),
        (0, "short"),
        (59, "short"),
        (60, "medium"),
        (300, "medium"),
        (301, "long"),
    ]
    start = datetime.fromisoformat(make_record()["start_time"])
    records = [
        make_record(end_time=(start + timedelta(seconds=seconds)).isoformat())
        for seconds, _ in expected
    ]
    assert (
        collect_enriched_rows(
            spark, records, "call_duration_seconds", "duration_bucket"
        )
        == expected
    )


def test_calendar_columns_use_ist(spark):
    start_times = ["2025-05-09T18:29:59", "2025-05-09T18:30:00", "2025-05-11T18:30:00"]
    assert collect_enriched_rows(
        spark,
        [make_record(start_time=start) for start in start_times],
        "call_date",
        "call_hour",
        "is_weekend",
    ) == [
        (date(2025, 5, 9), 23, False),
        (date(2025, 5, 10), 0, True),
        (date(2025, 5, 12), 0, False),
    ]


def test_historical_timestamp_uses_historical_utc_offset(spark):
    assert collect_enriched_rows(
        spark, [make_record(end_time="1943-01-01T00:00:00")], "end_time_ist"
    ) == [(datetime(1943, 1, 1, 6, 30),)]


def test_dst_transition_in_session_timezone_has_no_effect(spark):
    dst_gap_record = make_record(
        start_time="2025-03-09T02:30:00", end_time="2025-03-09T03:10:00"
    )
    assert collect_enriched_rows(
        spark, [dst_gap_record], "start_time_ist", "call_duration_seconds"
    ) == [(datetime(2025, 3, 9, 8), 2400)]


def test_only_missing_amounts_are_imputed(spark):
    records = [
        make_record(amount_promised=amount) for amount in (None, "NaN", "0", "3e3")
    ]
    assert collect_enriched_rows(
        spark, records, "amount_promised", "is_amount_imputed"
    ) == [
        (0.0, True),
        (0.0, True),
        (0.0, False),
        (3000.0, False),
    ]


def test_timezone_conversion_preserves_duration_across_dst_transition(spark):
    converted_df = convert_to_timezone(
        make_calls_df(spark, [make_call("a", "2025-03-30T06:25:00", 600)]),
        "Europe/London",
    )
    assert rows(
        converted_df, "start_time_local", "end_time_local", "call_duration_seconds"
    ) == [(datetime(2025, 3, 30, 0, 55), datetime(2025, 3, 30, 2, 5), 600)]


def test_calls_round_trip_through_raw_records(spark):
    calls_df = make_calls_df(
        spark,
        [
            make_call(
                "a",
                "2025-03-09T08:00:00",
                -30,
                amount_promised=23456789.5,
                retry_flag=True,
            ),
            make_call("b", amount_promised=0.0),
            make_call("c", amount_promised=0.0, is_amount_imputed=True),
        ],
    )
    assert rows(enrich(to_string_fields(to_records(calls_df)))) == rows(calls_df)
