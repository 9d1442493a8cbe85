"""Run one text operator from Parquet to Parquet. Existing output is never overwritten."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm import (
    archives,
    chat,
    exact_dedup,
    fingerprints,
    language,
    mixing,
    near_dedup,
    packing,
    secret_scan,
    tokens,
    toxicity,
)
from ringledger.llm.shingle_weights import NearDedupSettings
from ringledger.session import build_session
from ringledger.sources import files

Options = argparse.Namespace


def _train_language_model(spark: SparkSession, options: Options) -> str:
    """Train a language identification model on labelled documents and save it as JSON."""
    return language.train_language_model(spark.read.parquet(options.input)).to_json()


def _identify_languages(spark: SparkSession, options: Options) -> DataFrame:
    """Predict each document's language with a saved model, or filter documents by predicted language."""
    documents = spark.read.parquet(options.input)
    model = language.LanguageModel.from_json(files.read_text(spark, options.model))
    if options.keep:
        return language.filter_by_predicted_language(
            documents, model, wanted=options.keep
        )
    return language.identify_languages(documents, model)


def _train_toxicity_model(spark: SparkSession, options: Options) -> str:
    """Train a toxicity classifier chain on labelled documents and save it as JSON."""
    examples = toxicity.label_examples(
        spark.read.parquet(options.input), spark.read.parquet(options.labels)
    )
    if not options.categories:
        examples = toxicity.with_seeded_categories(examples)
    return toxicity.train_classifier_chain(
        examples, [*(options.categories or toxicity.SEED_WORDS), "toxic"]
    ).to_json()


def _score_toxicity(spark: SparkSession, options: Options) -> DataFrame:
    """Add toxicity probabilities to each document using a saved classifier chain."""
    chain = toxicity.ClassifierChain.from_json(files.read_text(spark, options.model))
    return toxicity.score_toxicity(spark.read.parquet(options.input), chain)


def _drop_exact_duplicates(spark: SparkSession, options: Options) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the first of each group."""
    return exact_dedup.drop_exact_copies(spark.read.parquet(options.input))


def _drop_near_duplicates(spark: SparkSession, options: Options) -> DataFrame:
    """Drop near-duplicate documents, keeping the first of each group."""
    return near_dedup.drop_near_copies(
        spark.read.parquet(options.input),
        NearDedupSettings(threshold=options.threshold),
    )


def _fingerprint(spark: SparkSession, options: Options) -> DataFrame:
    """Add a similarity fingerprint for comparing versions of a text."""
    return fingerprints.add_fingerprints(spark.read.parquet(options.input))


def _find_secrets(spark: SparkSession, options: Options) -> DataFrame:
    """Scan documents for secrets. The output reports locations, not values, so it is safe to share."""
    return secret_scan.scan_for_secrets(spark.read.parquet(options.input)).selectExpr(
        "doc_id", "inline(secrets)"
    )


def _mix(spark: SparkSession, options: Options) -> DataFrame:
    """Sample documents to target weights, defaulting to smoothed weights that upweight small groups."""
    margins = [
        mixing.Margin(column, weights) for column, weights in options.weights.items()
    ]
    return mixing.mix(
        spark.read.parquet(options.input),
        margins or mixing.smoothed_margins(),
        options.token_share,
    )


def _format_chats(spark: SparkSession, options: Options) -> DataFrame:
    """Format conversations as training windows with a loss mask."""
    return chat.format_windows(
        spark.read.parquet(options.input), options.budget, options.history
    )


def _pack(spark: SparkSession, options: Options) -> DataFrame:
    """Tokenize documents and pack the token IDs into training sequences."""
    chunks = tokens.tokenize_documents(
        spark.read.parquet(options.input),
        options.tokenizer,
        options.length,
        options.end_id,
    )
    return packing.assemble_sequences(packing.pack(chunks, options.length))


def _convert_arc(spark: SparkSession, options: Options) -> DataFrame:
    """Convert a folder of ARC files to WARC. The output is a per-file conversion report."""
    return archives.convert_arc_to_warc(spark, options.input, options.warc_folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ringledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    default_help = "(default: %(default)s)"

    def add_command(
        name: str, handler: Callable, **required_paths: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input")
        subparser.add_argument("output", help="a path that doesn't exist yet")
        for option, help_text in required_paths.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=True,
                metavar="PATH",
                help=help_text,
            )
        return subparser

    add_command("learn-languages", _train_language_model)
    identify_parser = add_command(
        "identify-languages", _identify_languages, model="the output of learn-languages"
    )
    identify_parser.add_argument(
        "--keep",
        nargs="+",
        metavar="LANG",
        help="drop the documents in any other language",
    )

    toxicity_parser = add_command(
        "learn-toxicity",
        _train_toxicity_model,
        labels="a table of doc_id, toxic and any categories",
    )
    toxicity_parser.add_argument(
        "--categories",
        nargs="+",
        metavar="COLUMN",
        help="in chain order (default: by seed words)",
    )
    add_command("score-toxicity", _score_toxicity, model="the output of learn-toxicity")

    add_command("drop-exact-copies", _drop_exact_duplicates)
    near_dedup_parser = add_command("drop-near-copies", _drop_near_duplicates)
    near_dedup_parser.add_argument(
        "--threshold",
        type=float,
        default=NearDedupSettings.threshold,
        help=default_help,
    )
    add_command("fingerprint", _fingerprint)
    add_command("find-secrets", _find_secrets)

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--token-share",
        type=float,
        required=True,
        help="the share of all tokens to draw",
    )
    mix_parser.add_argument(
        "--weights",
        type=json.loads,
        default={},
        metavar="JSON",
        help='like {"lang": {"en": 2, "fr": 1}}',
    )

    chat_parser = add_command("format-chats", _format_chats)
    chat_parser.add_argument(
        "--budget", type=int, default=1024, metavar="TOKENS", help=default_help
    )
    chat_parser.add_argument(
        "--history", type=int, default=256, metavar="TOKENS", help=default_help
    )

    pack_parser = add_command(
        "pack", _pack, tokenizer="a Hugging Face tokenizer file on this machine"
    )
    pack_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    pack_parser.add_argument(
        "--length", type=int, default=2048, metavar="TOKENS", help=default_help
    )

    add_command(
        "convert-arc", _convert_arc, warc_folder="a new folder for the WARC files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and save the resulting table or model."""
    parser = _parser()
    options = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    result = options.run(spark, options)
    if isinstance(result, str):
        files.write_text(spark, files.qualify_path(spark, options.output), result)
    else:
        result.write.parquet(options.output)
