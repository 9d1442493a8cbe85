import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ringledger.llm import queries, toxicity
from tests.comparing import rows
from tests.llm.samples import make_documents_df, generate_text, table, generate_words

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
CATEGORIES = [*toxicity.SEED_WORDS, "toxic"]


def test_high_precision_and_recall_on_holdout_set(spark, large_dataset):
    corpus_df = queries.read_documents(spark, large_dataset)
    labels_df = queries.read_table(spark, large_dataset, "labels")
    is_holdout = col("doc_id") % 4 == 0
    examples_df = toxicity.with_seeded_categories(
        toxicity.label_examples(corpus_df, labels_df.filter(~is_holdout))
    )
    scored_df = toxicity.score_toxicity(
        corpus_df.join(labels_df.filter(is_holdout), "doc_id"),
        toxicity.train_classifier_chain(examples_df, CATEGORIES),
    )
    confusion_matrix = {
        (label, prediction): count
        for label, prediction, count in scored_df.groupBy("toxic", "is_toxic")
        .count()
        .collect()
    }
    assert confusion_matrix[1, True] > 10 * confusion_matrix.get((1, False), 0)
    assert confusion_matrix[1, True] > 20 * confusion_matrix.get((0, True), 0)


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_mask_other_toxic_words(spark, ending):
    # The toxic words are synthetic.
    toxic_words = [f"{word}zq" for word in generate_words("abuse", 10)]
    long_text = generate_text("long", 800)
    toxic_texts = [
        f"{generate_text(i % 7, 30)} {i} {toxic_words[i % 10]}" for i in range(80)
    ]
    toxic_texts += [
        f"{long_text} {toxic_words[0]}{ending.format(i)}" for i in range(300)
    ]
    texts = toxic_texts + [f"{generate_text(i % 7, 30)} {i}" for i in range(600)]
    labels_df = table(
        spark,
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    chain = toxicity.train_classifier_chain(
        toxicity.label_examples(make_documents_df(spark, enumerate(texts)), labels_df),
        ["toxic"],
    )
    unseen_texts = pa.array(
        [f"{generate_text(3, 30)} {word}" for word in (*toxic_words, "friend")]
    )
    assert [score > 0.5 for (score,) in chain.predict(unseen_texts).to_pylist()] == [
        True
    ] * 10 + [False]


def test_examples_are_deduplicated_and_labelled_by_majority_vote(spark):
    labelled_texts = [("copied", int(i > 5)) for i in range(300)] + [
        ("tied", 0),
        ("tied", 1),
        ("tied", None),
    ]
    labelled_texts += [("outvoted", 1), ("outvoted", 0), ("outvoted", 0), ("single", 1)]
    corpus_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(labelled_texts)]
    )
    labels_df = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(labelled_texts)],
        LABELS_SCHEMA,
    )
    examples_df = toxicity.label_examples(corpus_df, labels_df, max_examples=4)
    assert sorted(examples_df.collect()) == [
        (0, "copied", 1),
        (300, "tied", 1),
        (303, "outvoted", 0),
        (306, "single", 1),
    ]


def test_downstream_models_train_on_out_of_fold_probabilities():
    # Each row has a unique feature, so a model can memorise its training rows but cannot generalise.
    indices = np.arange(60)
    features = toxicity.Features((60, 60), indices, indices, np.ones(60))
    labels = np.tile(indices % 2, (2, 1)).astype(float)
    models, (out_of_fold_probs,) = toxicity.fit_chain(
        features, labels, indices // 2 % 3, penalty=0.01
    )
    assert np.ptp(features.probabilities(models[0])) > 0.9
    assert np.ptp(out_of_fold_probs) < 0.01


def test_chain_uses_previous_category_prediction_as_feature():
    # The second category is labelled where feature 0 signals the first category, but never where feature 1 does.
    indices = np.arange(90)
    features = toxicity.Features(
        (90, 2), indices[:40], (indices[:40] >= 30).astype(int), np.full(40, 0.1)
    )
    first_labels = (indices < 40).astype(float)
    second_labels = np.where((indices >= 30) & (indices < 40), np.nan, first_labels)
    models, _ = toxicity.fit_chain(
        features, np.array([first_labels, second_labels]), indices % 3, penalty=0.05
    )
    assert (
        features.beside(features.probabilities(models[0]))
        .probabilities(models[1])[30:40]
        .min()
        > 0.5
    )


def test_chain_json_round_trip_preserves_predictions():
    texts = pa.array(["", *(generate_text(seed, 9) for seed in range(5))])
    rng = np.random.default_rng(0)
    terms = np.unique(toxicity._distinct_terms(texts).flatten().to_numpy()).astype(
        np.uint64
    )
    models = [
        rng.normal(0, 0.1, len(terms) + extra_weights) for extra_weights in (1, 2)
    ]
    chain = toxicity.ClassifierChain(
        ("insult", "toxic"), toxicity.Vocabulary(terms), models
    )
    restored = toxicity.ClassifierChain.from_json(chain.to_json())
    assert restored.categories == chain.categories and restored.predict(
        texts
    ) == chain.predict(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    # The toxic content in these texts is synthetic.
    documents = [
        (
            i,
            generate_text(i % 7, 20)
            + f" {i} you "
            + ("idiot" if i % 3 == 0 else "hero"),
        )
        for i in range(90)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(90)] + [
        (0, 1),
        (100, None),
        (101, 0),
        (None, 1),
        (999, 1),
    ]
    long_text = generate_text(1, 200_000)
    edge_cases = [
        (100, None),
        (101, ""),
        (102, "IDIOTS!"),
        (102, "IDIOTS!"),
        (None, "fine"),
        (103, long_text),
        (104, long_text + " idiot" * 9000),
    ]
    corpus_df = make_documents_df(spark, documents + edge_cases).withColumns(
        dict.fromkeys(("toxic", "is_toxic", "insult"), lit("mine"))
    )
    examples_df = toxicity.with_seeded_categories(
        toxicity.label_examples(corpus_df, table(spark, labels, LABELS_SCHEMA))
    )
    scored_df = toxicity.score_toxicity(
        corpus_df.filter("doc_id >= 100 OR doc_id IS NULL"),
        toxicity.train_classifier_chain(examples_df, CATEGORIES),
    )
    actual = rows(
        scored_df,
        "doc_id",
        "is_toxic",
        col("insult_score") > 0.5,
        col("contempt_score") > 0.5,
        "toxic",
    )
    assert actual == [
        (doc_id, doc_id in (102, 104), doc_id in (102, 104), False, "mine")
        for doc_id in (None, 100, 101, 102, 102, 103, 104)
    ]


def test_empty_training_set_predicts_non_toxic(spark):
    chain = toxicity.train_classifier_chain(
        toxicity.label_examples(
            make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
        ),
        ["toxic"],
    )
    assert chain.predict(pa.array(["anything"]))[0][0].as_py() < 0.5
    assert toxicity.score_toxicity(make_documents_df(spark, []), chain).collect() == []
