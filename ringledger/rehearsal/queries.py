"""Queries that generate full-scale test data from a dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators.enrichment import to_records, with_typed_values
from ringledger.operators.sampling import with_random_position
from ringledger.rehearsal import batches, faults
from ringledger.schema import RECORD_FIELDS
from ringledger.session import create_scratch_folder
from ringledger.sources.tables import raw_calls, stored_calls


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_calls(spark, data_dir).select("ingest_seq", *RECORD_FIELDS)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored calls with 1 in 20 rows duplicated."""
    return faults.inject_duplicates(stored_calls(spark, data_dir), ["call_id"])


def inject_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored calls with a required field set to null in 1 in 7 rows."""
    return faults.inject_missing(stored_calls(spark, data_dir), ["call_id"])


def inject_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with an unparseable start time in 1 in 35 rows."""
    return faults.inject_malformed(_read_raw_records(spark, data_dir), ["ingest_seq"])


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with their positions in a reproducible random order."""
    shuffled_df = with_random_position(
        _read_raw_records(spark, data_dir), ["ingest_seq"], faults.DEFAULT_SEED
    )
    return shuffled_df.select("ingest_seq", "new_position", *RECORD_FIELDS)


def noisy_test_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored calls as a shuffled batch of JSON files with known fault rates, and read it back."""
    folder = f"{create_scratch_folder(spark, 'rehearsal')}/batch"
    batches.write_noisy_batch(to_records(stored_calls(spark, data_dir)), folder)
    return with_typed_values(batches.read_batch(spark, folder))
