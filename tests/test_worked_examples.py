"""Test analytics on small synthetic datasets against results calculated by hand from the business rules."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from ringledger.analytics import agents, customers, reports, retries, traffic
from ringledger.operators.enrichment import enrich
from ringledger.operators.validation import validate_and_filter, validate
from ringledger.quality import audits, profiling, verdicts
from ringledger.schema import CALL_FILES_SCHEMA
from tests.comparing import sort_rows, rows
from tests.samples import (
    ARRIVAL_TIME,
    to_arrow_table,
    make_call,
    make_calls_df,
    make_raw_df,
    make_record,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
BASE_START_TIME = datetime(2025, 3, 3, 10)
OUTCOMES_BY_CODE = {
    "c": "connected",
    "n": "no_answer",
    "d": "dropped",
    "b": "callback_requested",
}

WEEK_CALLS = [
    make_call(
        "1", BASE_START_TIME, 10, agent_id="A", customer_phone="p", amount_promised=10.0
    ),
    make_call(
        "2",
        BASE_START_TIME,
        20,
        agent_id="A",
        customer_phone="p",
        amount_promised=0.0,
        call_outcome="dropped",
    ),
    make_call(
        "3",
        BASE_START_TIME,
        30,
        agent_id="B",
        customer_phone="p",
        is_amount_imputed=True,
    ),
    make_call(
        "4",
        BASE_START_TIME,
        400,
        agent_id="B",
        customer_phone="q",
        amount_promised=-4.0,
    ),
    make_call(
        "5",
        BASE_START_TIME,
        -5,
        agent_id="C",
        customer_phone="r",
        is_amount_imputed=True,
        call_outcome="callback_requested",
    ),
    make_call(
        "6",
        BASE_START_TIME + timedelta(7),
        60,
        agent_id="D",
        customer_phone="q",
        language="English",
        disposition_code="",
    ),
]

RAW_RECORDS = [
    make_record(call_id="a"),
    make_record(call_id="a", agent_id="other", amount_promised=None),
    make_record(call_id="b", language="hindi"),
    make_record(call_id="b", language="hindi"),
    make_record(call_id="c", agent_id=None, language=""),
    make_record(call_id="d", start_time="2025-05-07T18:30:00", amount_promised="NaN"),
]


def assert_rows(df, *expected):
    assert rows(df) == sort_rows(expected)


def make_call_attempts(phone, outcome_codes):
    """Build one call to `phone` per outcome code, a minute apart. Uppercase codes mark retries."""
    return [
        make_call(
            f"{phone}{i:03d}",
            BASE_START_TIME + timedelta(minutes=i),
            customer_phone=phone,
            call_outcome=OUTCOMES_BY_CODE[code.lower()],
            retry_flag=code.isupper(),
        )
        for i, code in enumerate(outcome_codes)
    ]


def test_spike_requires_five_drops_and_over_three_times_expected(spark):
    def make_daily_calls(agent, days_ago, dropped_count):
        outcomes = ["dropped"] * dropped_count + ["connected"] * (10 - dropped_count)
        return [
            make_call(
                f"{agent}{days_ago}{i}",
                BASE_START_TIME - timedelta(days_ago),
                agent_id=agent,
                call_outcome=outcome,
            )
            for i, outcome in enumerate(outcomes)
        ]

    cases = {
        "spike": (28, 2, 7),
        "exactly": (1, 2, 6),
        "few": (1, 0, 4),
        "too old": (29, 0, 9),
    }
    calls = [
        call
        for agent, (days_ago, baseline_drops, current_drops) in cases.items()
        for call in make_daily_calls(agent, days_ago, baseline_drops)
        + make_daily_calls(agent, 0, current_drops)
    ]
    assert_rows(
        agents.dropped_call_spikes(make_calls_df(spark, calls))
        .filter(col("call_date") == MONDAY)
        .drop("call_date"),
        ("spike", 10, 7, 10, 2, 2.0, True),
        ("exactly", 10, 6, 10, 2, 2.0, False),
        ("few", 10, 4, 10, 0, 0.0, False),
        ("too old", 10, 9, 0, 0, None, False),
    )


def test_occupancy_splits_calls_at_midnight(spark):
    overlapping_calls = [
        make_call("a", "2025-03-03T23:50:00", 1800),
        make_call("b", "2025-03-04T00:05:00", 300),
    ]
    call_ending_at_midnight = make_call(
        "c", "2025-03-03T23:00:00", 25 * 3600, agent_id="slow"
    )
    assert_rows(
        agents.occupancy(
            make_calls_df(spark, [*overlapping_calls, call_ending_at_midnight])
        ),
        ("AGT_1", MONDAY, 1, 600, 600, 1),
        ("AGT_1", TUESDAY, 2, 1500, 1200, 2),
        ("slow", MONDAY, 1, 3600, 3600, 1),
        ("slow", TUESDAY, 1, 86400, 86400, 1),
    )


def test_scorecard_allows_tied_ranks_but_busiest_agents_breaks_ties(spark):
    calls_df = make_calls_df(spark, WEEK_CALLS)
    assert_rows(
        agents.scorecard(calls_df),
        ("A", 2, 1, 1, 50.0, 15.0, 2, 10.0, 1),
        ("B", 2, 2, 2, 100.0, 215.0, 1, -4.0, 1),
        ("C", 1, 0, 1, 0.0, None, 0, 0.0, 3),
        ("D", 1, 1, 1, 100.0, 60.0, 1, 100.0, 3),
    )
    busiest_agents_df = agents.busiest_by_day_and_language(calls_df, agents=2).drop(
        "call_date"
    )
    assert_rows(
        busiest_agents_df,
        ("Hindi", 1, "B", 2, 2),
        ("Hindi", 2, "A", 2, 1),
        ("English", 1, "D", 1, 1),
    )


def test_reports_match_expected_rows(spark):
    expected = {
        reports.connect_rate_by_language: [
            ("English", 1, 1, 100.0),
            ("Hindi", 5, 3, 60.0),
        ],
        reports.callback_rate_by_hour: [(10, 6, 1, 16.67)],
        reports.duration_bucket_analysis: [
            ("short", 4, 66.67, 5.0),
            ("medium", 1, 16.67, 100.0),
            ("long", 1, 16.67, -4.0),
        ],
        reports.top_agents: [
            ("B", 2, 2, 0, 0, 0),
            ("A", 2, 1, 0, 1, 0),
            ("D", 1, 1, 0, 0, 0),
        ],
        reports.call_volume_by_date: [(MONDAY, 5, 3), (MONDAY + timedelta(7), 1, 1)],
    }
    metrics = reports.compute_call_metrics(make_calls_df(spark, WEEK_CALLS))
    assert {
        report: list(map(tuple, report(metrics).collect())) for report in expected
    } == expected


def test_traffic_by_group(spark):
    calls_df = make_calls_df(spark, WEEK_CALLS)
    assert_rows(
        traffic.metrics_cube(calls_df)
        .filter("call_date IS NULL AND duration_bucket IS NULL")
        .drop("call_date", "duration_bucket"),
        (None, 6, 4, 1, 66.67, 100.0, 26.5),
        ("Hindi", 5, 3, 1, 60.0, 83.33, 2.0),
        ("English", 1, 1, 0, 100.0, 16.67, 100.0),
    )
    assert_rows(
        traffic.disposition_outcomes(calls_df),
        ("D01", 5, 3, 0, 1, 1, 2.0),
        ("", 1, 1, 0, 0, 0, 100.0),
    )
    assert_rows(
        traffic.duration_percentiles(calls_df),
        ("Hindi", "connected", 3, 30, 400, 400, 400),
        ("Hindi", "dropped", 1, 20, 20, 20, 20),
        ("English", "connected", 1, 60, 60, 60, 60),
    )


def test_traffic_time_series_fills_gaps(spark):
    calls_df = make_calls_df(spark, WEEK_CALLS)
    empty_hours = [
        (day, hour, day > 5, 0, None, None)
        for day in range(1, 8)
        for hour in range(24)
        if (day, hour) != (1, 10)
    ]
    assert_rows(
        traffic.weekday_hour_rates(calls_df),
        (1, 10, False, 6, 66.67, 16.67),
        *empty_hours,
    )
    assert_rows(
        traffic.daily_volume_trend(calls_df)
        .filter("language = 'Hindi'")
        .drop("language"),
        (MONDAY, 5, 5.0, None, 5),
        *((MONDAY + timedelta(day), 0, 5 / (day + 1), None, 5) for day in range(1, 7)),
        (MONDAY + timedelta(7), 0, 0.0, -5, 5),
    )


def test_back_to_back_calls_are_not_concurrent(spark):
    calls = [
        make_call("a", BASE_START_TIME, 60),
        make_call("b", BASE_START_TIME + timedelta(seconds=60), 86400),
        make_call("c", BASE_START_TIME + timedelta(1)),
        make_call("d", BASE_START_TIME, 0),
    ]
    assert_rows(
        traffic.peak_concurrency(make_calls_df(spark, calls)),
        (MONDAY, 2, 1, BASE_START_TIME),
        (TUESDAY, 1, 2, BASE_START_TIME + timedelta(1)),
    )


def test_over_contacted_window_excludes_calls_exactly_24_hours_apart(spark):
    offsets_by_phone = {
        "exactly": (0, 1, 2, 86400),
        "just within": (0, 1, 86399, 86399),
    }
    calls = [
        make_call(
            f"{phone}{i}",
            BASE_START_TIME + timedelta(seconds=offset),
            customer_phone=phone,
        )
        for phone, offsets in offsets_by_phone.items()
        for i, offset in enumerate(offsets)
    ]
    assert_rows(
        customers.over_contacted(make_calls_df(spark, calls)),
        ("just within", 2, 4, BASE_START_TIME + timedelta(seconds=86399)),
    )


def test_customer_contact_summary(spark):
    assert_rows(
        customers.contact_summary(make_calls_df(spark, WEEK_CALLS)),
        ("p", 3, 2, BASE_START_TIME, BASE_START_TIME, "connected", 0.0, "Hindi"),
        (
            "q",
            2,
            2,
            BASE_START_TIME,
            BASE_START_TIME + timedelta(7),
            "connected",
            100.0,
            "Hindi",
        ),
        (
            "r",
            1,
            0,
            BASE_START_TIME,
            BASE_START_TIME,
            "callback_requested",
            None,
            "Hindi",
        ),
    )


def test_follow_up_is_strictly_later_and_breaks_ties_by_smallest_id(spark):
    follow_up_time = BASE_START_TIME + timedelta(seconds=90)
    callback_fields = {"call_outcome": "callback_requested"}
    calls = [
        make_call("ask", BASE_START_TIME, **callback_fields),
        make_call("same moment", BASE_START_TIME),
        make_call("y", follow_up_time),
        make_call("x", follow_up_time, **callback_fields),
    ]
    follow_ups_df = customers.callback_follow_up(make_calls_df(spark, calls)).drop(
        "customer_phone"
    )
    assert_rows(
        follow_ups_df, ("ask", "x", "callback_requested", 90), ("x", None, None, None)
    )


@pytest.mark.usefixtures("large_data_plans")
def test_retry_chain_spans_hot_key_partitions(spark):
    assert_rows(
        retries.chains(
            make_calls_df(
                spark, make_call_attempts("p", "N" * 149 + "C" + "n" + "N" * 49)
            )
        ),
        *((f"p{i:03d}", "p000", i + 1, 150, True) for i in range(150)),
        *((f"p{i:03d}", "p150", i - 149, 50, False) for i in range(150, 200)),
    )


def test_retry_effectiveness_and_connect_probability_within_two_retries(spark):
    calls_df = make_calls_df(
        spark,
        make_call_attempts("p", "nC")
        + make_call_attempts("q", "nDDC")
        + make_call_attempts("r", "nc"),
    )
    assert_rows(
        retries.effectiveness(calls_df),
        *[
            (1, None, 4, 1, 25.0),
            (2, "no_answer", 2, 1, 50.0),
            (3, "dropped", 1, 0, 0.0),
            (4, "dropped", 1, 1, 100.0),
        ],
    )
    assert_rows(
        retries.connect_probability(calls_df, most_retries=2).drop("language"),
        *[
            ("no_answer", 1, 2, 0.5),
            ("no_answer", 2, 2, 0.75),
            ("dropped", 1, 2, 0.5),
            ("dropped", 2, 2, 0.75),
        ],
    )


def test_batch_validation_reports(spark):
    raw_df = make_raw_df(spark, RAW_RECORDS)
    assert_rows(verdicts.run_summary(raw_df), (6, 2, 4, 2, 1))
    validated_df = validate(raw_df)
    assert verdicts.rejection_breakdown(validated_df).collect() == [
        ("bad_type", 2),
        ("missing_field", 1),
        ("duplicate", 1),
    ]
    assert verdicts.bucket_breakdown(enrich(validate_and_filter(raw_df))).collect() == [
        ("short", 1),
        ("medium", 1),
    ]
    reject_rates_df = verdicts.reject_rate_by(validated_df, "agent_id")
    assert_rows(
        reject_rates_df,
        ("AGT_1", 4, 0, 0, 2, 50.0),
        ("other", 1, 0, 1, 0, 100.0),
        (None, 1, 1, 0, 0, 100.0),
    )
    assert_rows(
        verdicts.find_lost_calls(raw_df, make_calls_df(spark, [make_call("c")])),
        ("b", 2, 2, 3, "bad_type"),
    )


def test_late_arrival_cutoff_is_local_midnight(spark):
    local_midnight = datetime(2025, 5, 7, 18, 30, tzinfo=timezone.utc)
    records = [
        make_record(
            call_id=str(offset), received_at=local_midnight + timedelta(seconds=offset)
        )
        for offset in (-86401, -1, 0, 86400)
    ]
    assert_rows(
        verdicts.late_arrivals_by_date(make_raw_df(spark, records)),
        (date(2025, 5, 7), 4, 2, 1, 2),
    )


def test_batch_profiling(spark):
    raw_df = make_raw_df(spark, RAW_RECORDS)
    profile_df = profiling.field_profile(raw_df).filter(
        "field_name IN ('agent_id', 'language', 'amount_promised')"
    )
    assert_rows(
        profile_df,
        ("agent_id", 1, 0, 0, 2, 5),
        ("language", 0, 1, 3, 3, 5),
        ("amount_promised", 1, 0, 0, 2, 5),
    )
    assert_rows(
        profiling.top_invalid_values(raw_df),
        ("language", 1, "hindi", 2),
        ("language", 2, "", 1),
    )
    assert_rows(
        profiling.duplicate_conflicts(raw_df),
        ("a", 2, 2, "agent_id,amount_promised"),
        ("b", 2, 1, ""),
    )


def test_resent_files_without_records_are_flagged(spark):
    bodies = ['[{"call_id": "a"}]', "[]", "", '{"error": "busy"}', None] * 2
    files = [
        {"file_id": i, "file_name": "f", "received_at": ARRIVAL_TIME, "body": body}
        for i, body in enumerate(bodies)
    ]
    resent_df = profiling.find_resent_files(
        spark.createDataFrame(to_arrow_table(files, CALL_FILES_SCHEMA))
    ).drop("file_name")
    assert_rows(resent_df, (5, True, 0), (6, False, 1), (7, False, 2), (8, False, 3))


def test_stored_call_audits(spark):
    implausible_call = make_call(
        "d",
        seconds=-1,
        agent_id="",
        customer_phone="+91 01234-56789",
        amount_promised=-1.0,
        disposition_code="d01",
    )
    calls_df = make_calls_df(
        spark,
        [
            make_call("a"),
            make_call("b"),
            make_call("c", seconds=0, call_outcome="dropped"),
            implausible_call,
        ],
    )
    findings = (
        "ends_before_start",
        "negative_amount",
        "empty_agent",
        "bad_phone",
        "unknown_disposition",
    )
    assert_rows(
        audits.find_implausible_calls(calls_df),
        *(("d", finding) for finding in findings),
    )
    duplicates_df = audits.find_double_logged_calls(calls_df).select(
        "call_id", "first_call_id", "differing_columns"
    )
    assert_rows(duplicates_df, ("b", "a", ""), ("c", "a", "end_time_ist,call_outcome"))
    assert_rows(
        audits.find_phone_format_variants(calls_df),
        ("+91 01234-56789", 1, "0123456789", 3),
    )
    assert_rows(
        audits.compare_calls(
            calls_df,
            make_calls_df(
                spark,
                [
                    make_call("a"),
                    make_call("b", language="English", agent_id="B"),
                    make_call("e"),
                ],
            ),
        ),
        *[
            ("a", "unchanged", None),
            ("b", "changed", "agent_id,language"),
            ("e", "added", None),
        ],
        *[("c", "removed", None), ("d", "removed", None)],
    )
