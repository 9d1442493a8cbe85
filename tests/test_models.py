"""Test models against holdout data, exact reference solutions and synthetic patterns."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from ringledger.models import (
    agent_effects,
    anomalies,
    connecting,
    forecast,
    queries,
    segments,
)
from ringledger.models.effects import is_recent
from ringledger.sources.tables import stored_calls
from tests.comparing import rows
from tests.samples import (
    make_call,
    make_calls_df,
    generate_edge_case_calls,
    write_dataset,
)

MONDAY = datetime(2025, 3, 3, 10)


@pytest.fixture(scope="module")
def calls(spark, medium_dataset):
    calls_pdf = stored_calls(spark, medium_dataset).toPandas()
    return calls_pdf.assign(
        is_held_out=calls_pdf.call_date
        >= sorted(set(calls_pdf.call_date))[-queries.HOLDOUT_DAYS]
    )


def log_loss(y_true, y_prob):
    return -np.mean(np.log(np.where(y_true, y_prob, 1 - y_prob)))


def make_holdout_calls(**overrides):
    """Build one call per holdout date, all later than the generated edge-case calls."""
    return [
        make_call(f"late{day}", datetime(2025, 6, 1 + day), **overrides)
        for day in range(queries.HOLDOUT_DAYS)
    ]


def test_propensity_outperforms_base_rate_on_holdout(spark, medium_dataset, calls):
    scored_pdf = queries.connect_propensity(spark, medium_dataset).toPandas()
    assert sorted(scored_pdf.call_id) == sorted(calls.call_id[calls.is_held_out])
    y_true = scored_pdf.is_connected
    y_prob = scored_pdf.connect_probability
    roc_auc = (y_prob.rank()[y_true].mean() - (y_true.sum() + 1) / 2) / (~y_true).sum()
    assert roc_auc >= 0.59
    base_rate = (calls.call_outcome[~calls.is_held_out] == "connected").mean()
    assert log_loss(y_true, y_prob) < log_loss(y_true, base_rate)


def test_amount_imputation_outperforms_median_on_holdout(spark, medium_dataset, calls):
    scored_pdf = calls.merge(
        queries.impute_amounts_learned(spark, medium_dataset).toPandas()
    )
    assert len(scored_pdf) == len(calls)
    observed_pdf = scored_pdf[~scored_pdf.is_amount_imputed]
    imputed_pdf = scored_pdf[scored_pdf.is_amount_imputed]
    assert observed_pdf.amount_filled.equals(observed_pdf.amount_promised)
    assert imputed_pdf.amount_filled.equals(imputed_pdf.predicted_amount)
    holdout_pdf = observed_pdf[observed_pdf.is_held_out]
    train_median = observed_pdf.amount_promised[~observed_pdf.is_held_out].median()
    median_abs_error = (
        (holdout_pdf.amount_promised - holdout_pdf.predicted_amount).abs().median()
    )
    assert (
        median_abs_error
        <= 0.9 * (holdout_pdf.amount_promised - train_median).abs().median()
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    ("query", "prediction", "changes"),
    [
        (
            queries.connect_propensity,
            "connect_probability",
            {"call_outcome": "dropped", "seconds": 1},
        ),
        (queries.impute_amounts_learned, "predicted_amount", {"amount_promised": 1e9}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, query, prediction, changes
):
    datasets = [
        write_dataset(
            tmp_path / name, stored_calls=generate_edge_case_calls(200) + holdout_calls
        )
        for name, holdout_calls in (
            ("one", make_holdout_calls()),
            ("other", make_holdout_calls(**changes)),
        )
    ]
    predictions = [
        dict(rows(query(spark, dataset), "call_id", prediction)) for dataset in datasets
    ]
    assert np.isfinite(list(predictions[0].values())).all()
    assert predictions[0] == pytest.approx(predictions[1], rel=1e-12)


def test_predictions_use_neutral_defaults_without_training_data(spark, tmp_path):
    dataset = write_dataset(tmp_path, stored_calls=make_holdout_calls())
    assert set(
        rows(queries.connect_propensity(spark, dataset), "connect_probability")
    ) == {(0.5,)}
    assert set(
        rows(queries.impute_amounts_learned(spark, dataset), "predicted_amount")
    ) == {(0.0,)}


def test_best_time_matches_customer_preferences(spark, tmp_path):
    preferences = {"lark": (8, "Marathi"), "owl": (19, "English"), "": (19, "Marathi")}
    history = [
        make_call(
            f"{phone}{day}{hour}{language}",
            MONDAY.replace(hour=hour) + timedelta(day),
            customer_phone=phone,
            language=language,
            call_outcome="connected" if (hour, language) == preference else "no_answer",
        )
        for phone, preference in preferences.items()
        for day in range(20)
        for hour in (8, 9, 13, 19)
        for language in ("Marathi", "English")
    ]
    cold_start_call = make_call(
        "once",
        MONDAY.replace(hour=13),
        customer_phone="stranger",
        call_outcome="no_answer",
    )
    recommendations_df = queries.best_time_to_call(
        spark, write_dataset(tmp_path, stored_calls=[*history, cold_start_call])
    )
    recommendations = {
        phone: (hour, language) for phone, hour, language, _ in rows(recommendations_df)
    }
    assert recommendations == preferences | {"stranger": (19, "Hindi")}


def test_best_time_distinguishes_hours_within_same_daypart(spark, store):
    history = [
        make_call(
            f"{preferred_hour}-{day}-{hour}",
            MONDAY.replace(hour=hour) + timedelta(day),
            customer_phone=str(preferred_hour),
            call_outcome="connected" if hour == preferred_hour else "no_answer",
        )
        for preferred_hour in range(8, 20)
        for day in range(8)
        for hour in range(8, 20)
    ]
    recommendations_df = connecting.best_time_to_call(
        store, make_calls_df(spark, history)
    )
    assert dict(rows(recommendations_df, "customer_phone", "best_hour")) == {
        str(preferred_hour): preferred_hour for preferred_hour in range(8, 20)
    }


def test_holdout_calls_matching_recommendations_have_higher_connect_rate(
    spark, store, medium_dataset, calls
):
    history_df = stored_calls(spark, medium_dataset)
    train_df = history_df.where(~is_recent(history_df, queries.HOLDOUT_DAYS))
    holdout_pdf = calls[calls.is_held_out].merge(
        connecting.best_time_to_call(store, train_df).toPandas()
    )
    matches_recommendation = (
        (holdout_pdf.call_hour - holdout_pdf.best_hour).abs() <= 1
    ) & (holdout_pdf.language == holdout_pdf.best_language)
    is_connected = holdout_pdf.call_outcome == "connected"
    assert (
        is_connected[matches_recommendation].mean()
        > is_connected[~matches_recommendation].mean() + 0.05
    )


def compute_reference_agent_rates(calls, l2_penalty=10):
    calls_pdf = pd.DataFrame(calls)
    agent_dummies = pd.get_dummies(calls_pdf.agent_id)
    design_matrix = np.hstack(
        [agent_dummies, pd.get_dummies(calls_pdf.customer_phone)]
    ).astype(float)
    labels = (calls_pdf.call_outcome == "connected").to_numpy(float)
    regularized_gram = design_matrix.T @ design_matrix + l2_penalty * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (labels - labels.mean())
    )
    return dict(zip(agent_dummies.columns, labels.mean() + effects))


@pytest.mark.usefixtures("large_data_plans")
def test_agent_effects_match_closed_form_solution(spark):
    collinear_calls = [
        make_call(f"x{i}", agent_id="loner", customer_phone="own") for i in range(500)
    ]
    calls = generate_edge_case_calls(600) + collinear_calls
    rates_df = agent_effects.adjusted_connect_share(make_calls_df(spark, calls))
    assert dict(rows(rates_df, "agent_id", "adjusted_connect_share")) == pytest.approx(
        compute_reference_agent_rates(calls), rel=1e-3
    )


def test_agent_effects_with_no_connected_calls(spark):
    rates_df = agent_effects.adjusted_connect_share(
        make_calls_df(spark, [make_call("a", call_outcome="dropped")])
    )
    assert rows(rates_df) == [("AGT_1", 1, 0, 0.0)]


def test_forecast_outperforms_mean_baseline(spark, medium_dataset, calls):
    forecast_pdf = queries.forecast_hourly_volume(spark, medium_dataset).toPandas()
    train_pdf = calls[calls.call_date < forecast_pdf.call_date.min()]
    assert (len(forecast_pdf), forecast_pdf.actual_calls.sum()) == (
        calls.language.nunique() * 168,
        len(calls) - len(train_pdf),
    )
    baseline = (
        forecast_pdf.language.map(train_pdf.language.value_counts())
        / 24
        / (forecast_pdf.call_date.min() - calls.call_date.min()).days
    )
    assert (
        forecast_pdf.actual_calls - forecast_pdf.forecast_calls
    ).abs().sum() <= 0.8 * (forecast_pdf.actual_calls - baseline).abs().sum()


def test_forecast_repeats_weekly_pattern_regardless_of_holdout_data(spark):
    outage_day = 9
    train_calls = [
        make_call(f"s{day}", MONDAY + timedelta(day))
        for day in range(21)
        if day % 7 != 6 and day != outage_day
    ]
    holdout_calls = [
        make_call(f"x{i}", MONDAY + timedelta(27), language="new") for i in range(9)
    ]
    forecast_rows = forecast.backtest_last_week(
        make_calls_df(spark, train_calls + holdout_calls)
    ).collect()
    assert len(forecast_rows) == 2 * 168
    for row in forecast_rows:
        is_call_expected = (
            row.language == "Hindi"
            and row.call_hour == 10
            and row.call_date.weekday() != 6
        )
        assert row.forecast_calls == pytest.approx(float(is_call_expected))


def test_segments_have_low_within_cluster_variance(spark, medium_dataset, calls):
    customers_pdf = (
        queries.customer_segments(spark, medium_dataset)
        .toPandas()
        .set_index("customer_phone")
        .sort_index()
    )
    features = customers_pdf[["connect_share", "callback_share", "promise_share"]]
    outcome = calls.call_outcome
    response_flags = [
        outcome == "connected",
        outcome == "callback_requested",
        ~calls.is_amount_imputed,
    ]
    assert np.allclose(
        features, pd.concat(response_flags, axis=1).groupby(calls.customer_phone).mean()
    )
    assert set(customers_pdf.segment) == set(range(5))
    within_cluster_sse = (
        ((features - features.groupby(customers_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    calls_df = make_calls_df(
        spark, [make_call(phone, customer_phone=phone) for phone in ("", "1", "2")]
    )
    assert rows(segments.customer_segments(calls_df), "segment") == [(0,)] * 3


def test_edge_case_calls_produce_finite_results(spark, messy_dataset):
    for query in (
        queries.unusual_call_patterns,
        queries.forecast_hourly_volume,
        queries.customer_segments,
    ):
        numeric_pdf = (
            query(spark, messy_dataset)
            .drop("amount_promised")
            .toPandas()
            .select_dtypes("number")
        )
        assert len(numeric_pdf) > 0 and np.isfinite(numeric_pdf).all(axis=None)


def test_injected_anomalies_rank_highest(spark):
    no_answer_fields = {"call_outcome": "no_answer", "is_amount_imputed": True}
    normal_calls = [make_call(f"c{i}", seconds=600) for i in range(400)]
    normal_calls += [
        make_call(f"n{i}", seconds=20, **no_answer_fields) for i in range(200)
    ]
    anomalous_calls = [
        make_call("long silence", seconds=600, **no_answer_fields),
        make_call("fortune", seconds=600, amount_promised=1e9),
    ]
    ranked_df = anomalies.rank_anomalous_calls(
        make_calls_df(spark, normal_calls + anomalous_calls)
    )
    first, second, *others = rows(ranked_df, "place", "call_id", "most_unusual")
    assert [first, second] == [(1, "fortune", "amount"), (2, "long silence", "length")]
    assert [rank for rank, *_ in others] == [3] * 200 + [203] * 400
