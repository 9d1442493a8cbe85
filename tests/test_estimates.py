"""Validate sketch estimates and samples against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, expr

from ringledger.analytics import agents, estimates, queries
from ringledger.operators.bloom import BloomFilter
from ringledger.quality.queries import approx_seen_ids
from ringledger.sources.tables import raw_calls, stored_calls
from tests.comparing import rows
from tests.samples import make_call, make_calls_df, generate_edge_case_calls


def test_approx_customer_reach_is_within_five_percent(spark, dataset):
    phones_by_group = defaultdict(list)
    for language, call_date, phone in rows(
        stored_calls(spark, dataset), "language", "call_date", "customer_phone"
    ):
        phones_by_group[language, call_date].append(phone)
    estimated = queries.approx_customer_reach(spark, dataset).collect()
    assert {(row.language, row.call_date): row.total_calls for row in estimated} == {
        key: len(phones) for key, phones in phones_by_group.items()
    }
    for row in estimated:
        window_keys = [
            key
            for key in phones_by_group
            if key[0] == row.language and 0 <= (row.call_date - key[1]).days < 7
        ]
        assert row.customers_1d == pytest.approx(
            len(set(phones_by_group[row.language, row.call_date])), rel=0.05
        )
        assert row.customers_7d == pytest.approx(
            len({phone for key in window_keys for phone in phones_by_group[key]}),
            rel=0.05,
        )


def test_empty_phone_number_counts_as_customer(spark):
    reach_df = estimates.customer_reach(
        make_calls_df(spark, [make_call("a", customer_phone="")])
    )
    assert rows(reach_df, "customers_1d", "customers_7d") == [(1, 1)]


def test_quantiles_are_within_rank_error_bound(spark, dataset):
    amounts_by_group = defaultdict(list)
    promised_df = stored_calls(spark, dataset).filter(
        "NOT is_amount_imputed AND amount_promised < 1e308"
    )
    for language, bucket, amount in rows(
        promised_df, "language", "duration_bucket", "amount_promised"
    ):
        amounts_by_group[language, bucket].append(amount)
    estimated = rows(queries.approx_amount_quantiles(spark, dataset))
    assert [row[:3] for row in estimated] == [
        (*group, len(values)) for group, values in amounts_by_group.items()
    ]
    for language, bucket, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(amounts_by_group[language, bucket], 1)
                if amount == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= count / 1000 + 1
            )


def test_quantiles_ignore_imputed_and_infinite_amounts(spark):
    calls = [
        make_call("a"),
        make_call("b", amount_promised=float("inf")),
        make_call("c", amount_promised=0.0, is_amount_imputed=True),
    ]
    assert rows(estimates.amount_quantiles(make_calls_df(spark, calls))) == [
        ("Hindi", "medium", 1, 100.0, 100.0, 100.0)
    ]


def assert_frequency_estimates(estimated, values):
    exact_counts = Counter(value for value in values if value is not None)
    error_bound = exact_counts.total() / 2000
    assert {
        value for value, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimated)
    assert all(
        exact_counts[value] >= error_bound
        and abs(count - exact_counts[value]) <= error_bound
        for value, count in estimated.items()
    )


def test_frequent_phone_number_counts_are_within_error_bound(spark, dataset):
    phones = [
        phone
        for (phone,) in raw_calls(spark, dataset).select("customer_phone").collect()
    ]
    assert_frequency_estimates(
        dict(queries.approx_frequent_numbers(spark, dataset).collect()), phones
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_col = expr(
        "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 2001 = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'hot' END"
    )
    values_df = spark.range(300_000, numPartitions=5).select(
        coalesce(value_col, col("id").cast("string")).alias("value")
    )
    estimated = dict(estimates.frequent_values(values_df, "value").collect())
    assert_frequency_estimates(estimated, values_df.toArrow()["value"].to_pylist())
    assert (
        estimates.frequent_values(values_df.filter("value = 'absent'"), "value").count()
        == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, dataset):
    stored_ids = {
        call_id for (call_id,) in rows(stored_calls(spark, dataset), "call_id")
    }
    incoming_counts = Counter(
        call_id
        for (call_id,) in rows(raw_calls(spark, dataset).select("call_id").dropna())
    )
    results = approx_seen_ids(spark, dataset).collect()
    flagged_ids = {row.call_id for row in results if row.maybe_stored}
    assert {row.call_id: row.records for row in results} == incoming_counts
    assert stored_ids & set(incoming_counts) <= flagged_ids
    assert len(flagged_ids - stored_ids) <= len(set(incoming_counts) - stored_ids) / 100


def test_empty_bloom_filter_matches_nothing(spark):
    assert rows(
        BloomFilter.of(spark.range(0), "id").screen(spark.range(2), "id", "seen")
    ) == [(0, False), (1, False)]


def test_review_sample_covers_all_groups_and_is_deterministic(spark):
    calls = generate_edge_case_calls(400)
    call_ids_by_group = defaultdict(set)
    sample_numbers_by_group = defaultdict(list)
    for call in calls:
        call_ids_by_group[call["agent_id"], call["call_outcome"]].add(call["call_id"])
    sample = rows(agents.review_sample(make_calls_df(spark, calls)))
    for agent_id, outcome, sample_no, call_id, group_size in sample:
        assert call_id in call_ids_by_group[agent_id, outcome] and group_size == len(
            call_ids_by_group[agent_id, outcome]
        )
        sample_numbers_by_group[agent_id, outcome].append(sample_no)
    assert sample_numbers_by_group == {
        group: list(range(1, min(5, len(ids)) + 1))
        for group, ids in call_ids_by_group.items()
    }
    assert len({row[3] for row in sample}) == len(sample)
    assert (
        rows(agents.review_sample(make_calls_df(spark, calls[::-1]).repartition(5)))
        == sample
    )
