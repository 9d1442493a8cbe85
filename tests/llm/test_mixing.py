import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ringledger.llm import mixing
from ringledger.llm.mixing import Margin
from tests.comparing import rows
from tests.llm.samples import make_documents_df, get_physical_plan, generate_text

TARGETS = {
    "source": {"0": 2, "1": 1, "2": 1},
    "lang": {"0": 1, "1": 1},
    "topic": {"0": 3, "1": 2},
}
MARGINS = [Margin(name, weights) for name, weights in TARGETS.items()]


def test_raking_matches_numpy_reference_and_sample_meets_target_margins(spark):
    corpus_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "greatest(id % 7 - 4, 0) AS source",
        "int(id % 11 + id % 7 > 9) AS lang",
        "int(id % 13 + id % 11 > 12) AS topic",
        "1 + id % 17 AS size",
    )
    cells_df = mixing.rake(corpus_df, MARGINS, 0.2, col("size"))
    token_counts = np.zeros((3, 2, 2))
    probabilities = np.zeros((3, 2, 2))
    for *cell_key, count, probability in cells_df.collect():
        (
            token_counts[tuple(map(int, cell_key))],
            probabilities[tuple(map(int, cell_key))],
        ) = (count, probability)
    target_shares = [
        np.array([*weights.values()]) / sum(weights.values())
        for weights in TARGETS.values()
    ]
    fitted = token_counts.copy()
    for axis in [0, 1, 2] * 200:
        marginal_totals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.2
            * token_counts.sum()
            * target_shares[axis].reshape(marginal_totals.shape)
            / marginal_totals
        )
    assert probabilities == pytest.approx(fitted / token_counts, rel=2e-3)

    flagged_df = mixing.sample_documents(corpus_df, MARGINS, cells_df)
    assert "Python" not in get_physical_plan(
        flagged_df
    ) and "hashpartitioning" not in get_physical_plan(flagged_df)
    sample_pdf = flagged_df.where("sampled").toArrow().to_pandas()
    for name, expected in zip(TARGETS, target_shares):
        assert (
            sample_pdf.groupby(name)["size"].sum() / (0.2 * token_counts.sum())
        ).tolist() == pytest.approx(expected, abs=0.02)


def test_rake_fully_samples_undersized_category_and_excludes_unlisted_category(
    spark, large_data_plans
):
    corpus_df = spark.createDataFrame(
        [("big", 900), ("small", 10), ("other", 90), (None, None)],
        "source string, size long",
    )
    cells_df = mixing.rake(
        corpus_df, [Margin("source", {"big": 1, "small": 1})], 0.18, col("size")
    )
    probabilities = dict(rows(cells_df.where("tokens > 0"), "source", "probability"))
    assert probabilities == pytest.approx({"big": 0.1, "small": 1, "other": 0})


def test_mix_with_full_token_share_preserves_edge_case_rows_and_conflicting_columns(
    spark,
):
    edge_case_rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (2, "", "en", "a"),
        (None, "MIT License", "en", None),
        (3, generate_text(0, 200_000)),
    ]
    input_df = make_documents_df(spark, edge_case_rows).withColumns(
        dict.fromkeys(("topic", "part_0", "cell_probability", "tokens"), lit("mine"))
    )
    mixed_df = mixing.mix(
        input_df,
        [
            Margin("source"),
            Margin("lang"),
            Margin("topic", derived=mixing.classify_topic()),
        ],
        1.0,
    )
    assert mixed_df.columns == input_df.columns and rows(mixed_df) == rows(input_df)
    assert rows(
        input_df.where("doc_id < 3 OR doc_id IS NULL"),
        mixing.classify_topic(),
        mixing.document_tokens(),
    ) == [
        *[("general", 1)] * 3,
        ("legal", 3),
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert (
        mixing.mix(
            make_documents_df(spark, []), mixing.smoothed_margins(), 0.5
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        mixing.rake(make_documents_df(spark, []), MARGINS, 1.5)
    with pytest.raises(ValueError):
        Margin("source", {"a": -1})
