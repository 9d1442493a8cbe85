"""Readers for a dataset: a directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringledger import schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{data_dir}/{table}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, table: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(table_path(data_dir, table))


def raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated records, with string fields and an arrival sequence number."""
    return _read_table(spark, data_dir, "raw_calls", schema.RAW_CALLS_SCHEMA)


def call_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered JSON files, one row per file."""
    return _read_table(spark, data_dir, "call_files", schema.CALL_FILES_SCHEMA)


def call_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON message feed, which has at-least-once delivery."""
    return _read_table(spark, data_dir, "call_feed", schema.CALL_FEED_SCHEMA)


def stored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calls accepted and enriched by previous loads."""
    return _read_table(spark, data_dir, "stored_calls", schema.CALLS_SCHEMA)


def ingestion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingestion log, with one row of record counts per previous load."""
    return _read_table(spark, data_dir, "ingestion_log", schema.INGESTION_LOG_SCHEMA)
