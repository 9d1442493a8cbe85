"""Read call records from JSON files (one array each) and messages (one object each).

Spark's JSON reader is unsuitable for both. It loses the record order, which deduplication relies
on, and it discards a whole array if one element is malformed. Deliveries are therefore read as
text and parsed against the declared record schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from ringledger.functions.json_text import (
    array_field_texts,
    restore_original_text,
    field_texts,
    compact_json_object,
)
from ringledger.functions.reuse import cache_per_context
from ringledger.schema import RECORD_FIELDS, RECORD_SCHEMA
from ringledger.session import materialize
from ringledger.sources import files
from ringledger.sources.folders import (
    file_stream_reader,
    list_empty_files,
    create_small_files_session,
)

# Files are ordered by id, then by name. The id, if any, comes from a numeric file name prefix,
# like 17-calls.json, or from a partition folder, like file_id=17/calls.json.
FILE_COLUMNS = ("file_id", "file_name")
FILE_ORDER = (*FILE_COLUMNS, "record_no")
_FILE_ID_PATTERN = r"(?:^|/)(?:file_id=|(?=[^/]*$))(-?[0-9]+)"

MESSAGE_ORDER = ("message_id",)


def _file_columns(file_name: Column) -> list[Column]:
    return [
        regexp_extract(file_name, _FILE_ID_PATTERN, 1)
        .try_cast("long")
        .alias("file_id"),
        file_name.alias("file_name"),
    ]


def _to_deliveries(text_df: DataFrame, folder: str) -> DataFrame:
    """Select each file's id, name and body. File names are relative to ``folder``."""
    uri = replace("_metadata.file_path", lit(":///"), lit(":/"))
    path = url_decode(replace(uri, lit("+"), lit("%2B")))
    relative_path = substr(
        path, lit(len(files.qualify_path(text_df.sparkSession, folder).rstrip("/")) + 2)
    )
    file_name = when(relative_path != "", relative_path).otherwise(
        substring_index(path, "/", -1)
    )
    return text_df.select(*_file_columns(file_name), col("value").alias("body"))


@cache_per_context
def _record_fields() -> list[Column]:
    return [
        restore_original_text(col("_record")[name]).alias(name)
        for name in RECORD_FIELDS
    ]


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively into one row per non-empty file: ``file_id``, ``file_name`` and its text as ``body``."""
    return _to_deliveries(
        create_small_files_session(spark).read.text(
            folder, wholetext=True, recursiveFileLookup=True
        ),
        folder,
    )


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files as they arrive, with the same columns as :func:`read_deliveries`."""
    return _to_deliveries(
        file_stream_reader(spark, files_per_batch).text(folder, wholetext=True), folder
    )


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Explode each file into one row per array element, with a 0-based ``record_no`` and the ten fields as strings.

    A file with no elements produces one row with a null ``record_no``, so that every file is accounted for.
    ``is_readable`` indicates whether the file is one complete JSON array; ``body`` is kept only when it isn't.
    """
    metadata_columns = [name for name in deliveries_df.columns if name != "body"]
    is_readable = col("_elements").isNotNull()
    return (
        deliveries_df.withColumn(
            "_elements", array_field_texts(col("body"), RECORD_SCHEMA)
        )
        .withColumns(
            {"is_readable": is_readable, "body": when(~is_readable, col("body"))}
        )
        .select(
            *metadata_columns,
            "is_readable",
            "body",
            posexplode_outer("_elements").alias("record_no", "_record")
        )
        .select(
            *metadata_columns, "is_readable", "body", "record_no", *_record_fields()
        )
    )


def select_delivered_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from parsed deliveries, dropping the placeholder rows for files with no records."""
    return parsed_df.filter(col("record_no").isNotNull()).drop("is_readable", "body")


def list_empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files, which Spark's readers skip, with the same schema as :func:`select_unreadable_files`."""
    return list_empty_files(spark, folder).select(
        *_file_columns(col("name")), lit("").alias("body")
    )


def select_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed as a complete JSON array, with their raw text."""
    return parsed_df.filter(~col("is_readable")).select(*FILE_COLUMNS, "body")


def read_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return a folder's records and unreadable files. Each file is parsed once, into Parquet in scratch storage."""
    parsed_df = materialize(parse_deliveries(read_deliveries(spark, folder)))
    unreadable_df = select_unreadable_files(parsed_df).unionByName(
        list_empty_deliveries(spark, folder)
    )
    return select_delivered_records(parsed_df), unreadable_df.hint("rebalance")


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each message's ``payload``, adding ``is_readable`` and the ten record fields as strings."""
    return messages_df.withColumn(
        "_record", field_texts(compact_json_object(col("payload")), RECORD_SCHEMA)
    ).select(
        *messages_df.columns,
        col("_record").isNotNull().alias("is_readable"),
        *_record_fields()
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``. Redeliveries are exact copies, so it doesn't matter which is kept."""
    return messages_df.dropDuplicates(list(MESSAGE_ORDER))
