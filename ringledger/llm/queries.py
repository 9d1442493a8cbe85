"""Queries that run the text operators over full dataset tables with production settings.

A dataset is a directory containing ``documents`` (``doc_id``, ``text``, ``lang``, ``source``) and, for
toxicity, ``labels`` (``doc_id``, ``toxic``), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ringledger.llm import exact_dedup, language, mixing, packing, tokens, toxicity
from ringledger.operators.skew import repartition_if_few_files
from ringledger.session import materialize
from ringledger.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
MIXTURE_TOKEN_SHARE = 0.5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed so that even a single file uses all cores."""
    return repartition_if_few_files(read_table(spark, data_dir, "documents"), "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probabilities for three abuse categories and, conditioned on them, overall toxicity."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    examples = toxicity.with_seeded_categories(
        toxicity.label_examples(documents, read_table(spark, data_dir, "labels"))
    )
    chain = toxicity.train_classifier_chain(examples, [*toxicity.SEED_WORDS, "toxic"])
    return toxicity.score_toxicity(documents, chain).drop("text")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset assigned to each document piece, with a checksum of its token ids."""
    pieces = tokens.tokenize_documents(
        documents, tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents in a dataset."""
    return packing_plan(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are excluded from training (``held_out``) to evaluate accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = language.train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predicted_df = language.identify_languages(read_documents(spark, data_dir), model)
    return predicted_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with identical text after whitespace normalization."""
    return exact_dedup.build_index(read_table(spark, data_dir, "documents")).groups()


EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and ``sampled`` flag for a smoothed mixture of half the tokens."""
    margins = mixing.smoothed_margins()
    category_cols = [margin.part().alias(margin.name) for margin in margins]
    metadata_df = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", *category_cols, mixing.document_tokens().alias("n_tokens")
        )
    )
    column_margins = [
        mixing.Margin(margin.name, margin.weights, margin.exponent)
        for margin in margins
    ]
    return mixing.sample_documents(
        metadata_df,
        column_margins,
        mixing.rake(metadata_df, column_margins, MIXTURE_TOKEN_SHARE, col("n_tokens")),
    )
