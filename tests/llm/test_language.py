import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ringledger.llm import language, queries
from ringledger.llm.byte_cnn import ByteCnn
from tests.comparing import rows
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_rows,
)

# Synthetic languages with disjoint alphabets.
ALPHABETS_BY_LANGUAGE = {"aa": "aeiklmn", "bb": "oubdgrä", "cc": "αβγδεζ"}


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (i, generate_text(i, 40, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for i, lang in enumerate([*ALPHABETS_BY_LANGUAGE] * 20)
    ]
    edge_case_rows = [
        (100, None, "xx"),
        (101, "123", "yy"),
        (102, "words", None),
        (None, "amalie", "aa"),
    ]
    return language.train_language_model(
        make_documents_df(spark, labelled_rows + edge_case_rows), steps=80
    )


def test_gradients_match_finite_differences():
    network = ByteCnn(3, (2, 3), 4, 3, seed=0)
    rng = np.random.default_rng(0)
    network.embedding, network.output = network.embedding.astype(float), rng.normal(
        size=network.output.shape
    )
    network.kernels = [kernel.astype(float) for kernel in network.kernels]
    windows = rng.integers(97, 103, (5, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        perturbation = rng.normal(size=parameter.shape) * 1e-7
        loss_before = compute_loss()
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(spark, medium_dataset):
    labels_by_id = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dataset, "documents")
    }
    predictions = queries.predicted_languages(spark, medium_dataset).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels_by_id)
    assert (
        np.mean(
            [
                row.lang_pred == labels_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_prediction_uses_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    long_text = generate_text(0, 500, ALPHABETS_BY_LANGUAGE["aa"]) + generate_text(
        0, 200_000, ALPHABETS_BY_LANGUAGE["bb"]
    )
    input_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 — €"),
            (4, "δεζα"),
            (4, "δεζα"),
            (5, long_text, "aa"),
            (None, "kimela"),
        ],
    )
    predictions_df = language.identify_languages(
        input_df.withColumn("score", lit("mine")), model
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert rows(predictions_df, "doc_id", "lang_pred") == [
        (None, "aa"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "cc"),
        (4, "cc"),
        (5, "bb"),
    ]
    assert rows(predictions_df.filter("doc_id < 4"), "score") == [(0.0,)] * 3


def test_prediction_is_independent_of_other_rows_in_batch(model):
    text = generate_text(
        1, 70, ALPHABETS_BY_LANGUAGE["aa"] + ALPHABETS_BY_LANGUAGE["bb"]
    )
    single_prediction = model.predict(pa.array([text]))[0]
    batched_prediction = model.predict(pa.array(["αβγ" * 99, text, ""]))[1]
    assert single_prediction.as_py() == pytest.approx(batched_prediction.as_py())


def test_json_round_trip_preserves_predictions(model):
    texts = pa.array(
        [
            "",
            *(
                generate_text(seed, 4, "".join(ALPHABETS_BY_LANGUAGE.values()))
                for seed in range(20)
            ),
        ]
    )
    for original in (model, language.LanguageModel([], ByteCnn(0, (2,), 4, 3, seed=1))):
        assert language.LanguageModel.from_json(original.to_json()).predict(
            texts
        ) == original.predict(texts)


def test_filter_preserves_columns_fills_missing_labels_and_runs_inference_once(
    spark, model
):
    input_rows = [
        (1, generate_text(1, 30, ALPHABETS_BY_LANGUAGE["aa"]), None),
        (2, generate_text(2, 30, ALPHABETS_BY_LANGUAGE["cc"]), "cc"),
        (3, "404", "aa"),
    ]
    input_df = make_documents_df(spark, input_rows).withColumn(
        "prediction", lit("mine")
    )
    filtered_df = language.filter_by_predicted_language(
        input_df, model, wanted=["aa", "bb"]
    )
    assert rows(filtered_df) == [(1, input_rows[0][1], "aa", None, "mine")]
    assert (
        get_physical_plan(language.filter_by_predicted_language(input_df, model)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language.train_language_model(make_documents_df(spark, []))
    assert empty_model.predict(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]
    assert (
        language.identify_languages(make_documents_df(spark, []), empty_model).count()
        == 0
    )
    assert (
        language.filter_by_predicted_language(
            make_documents_df(spark, [(1, "text")]), empty_model
        ).count()
        == 0
    )
