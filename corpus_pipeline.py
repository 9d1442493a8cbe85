"""Prepare a training corpus: filter by language, drop exact and near duplicates, mix sources, and pack sequences.

Each stage consumes the previous stage's output. Results are materialized to shared storage, so
losing an executor never recomputes an earlier stage. To save the final packing plan, run

    spark-submit corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm import exact_dedup, language, mixing, near_dedup, queries
from ringledger.session import build_session, materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled languages and drop documents not identified as one of them."""
    return language.filter_by_predicted_language(
        docs, language.train_language_model(docs)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the first."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, reweighting towards underrepresented sources, languages and topics."""
    return mixing.mix(docs, mixing.smoothed_margins(), queries.MIXTURE_TOKEN_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.packing_plan(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset and return the packing plan for the retained documents."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.dataset).write.parquet(arguments.output)
