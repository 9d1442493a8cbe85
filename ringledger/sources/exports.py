"""CSV and JSON exports for users and downstream systems.

A small report is a single file that is replaced atomically. A large export is a folder at a fixed path.
Executors write to a staging folder that is renamed to that path once complete, so consumers never see
a partial export or a mix of two versions. The previous version is archived in a sibling ``_superseded`` folder.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ringledger.sources import files

_EXPORT_MARKER = "_EXPORT"

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# RFC 4180 quoting with no whitespace trimming. Null is written as an empty field and an empty string as "".
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_FORMAT_OPTIONS,
}

# In a single-column CSV, a null would be a blank line, which readers skip. This marker is written
# instead, and strings that look like it are escaped with an extra backslash.
_SINGLE_COLUMN_NULL_VALUE = r"\N"

# Types that CSV doesn't support, which are serialized as strings.
_JSON_TYPES = ("array", "map", "struct", "variant")
_TEXT_TYPES = (*_JSON_TYPES, "binary", "void", "interval")

# Disable the session's per-file record limit for output that is only valid as a whole file.
_UNSPLIT_FILE_OPTIONS = {"maxRecordsPerFile": "0"}

# The fastest gzip level compresses nearly as well as the default. Gzip isn't splittable, so keep the files small.
_COMPRESSED_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "500000",
}

# A format pattern with enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


@contextmanager
def _stage_export(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``folder`` on successful exit.

    Raises:
        FileExistsError: the folder contains something other than an export.
    """
    folder = files.qualify_path(spark, folder)
    parent, _, name = folder.rpartition("/")
    target_exists = files.exists(spark, folder)
    if target_exists and not (
        files.exists(spark, f"{folder}/{_EXPORT_MARKER}")
        or files.is_empty(spark, folder)
    ):
        raise FileExistsError(f"{folder} holds files that are no export")
    with files.staging_folder(spark, parent) as staging_path:
        yield f"{staging_path}/rows"
        files.write_text(spark, f"{staging_path}/rows/{_EXPORT_MARKER}", "")
        if target_exists:
            archive_path = files.make_folder(
                spark, f"{parent}/_superseded/{uuid.uuid4().hex}"
            )
            files.publish(spark, folder, f"{archive_path}/{name}")
        files.publish(spark, f"{staging_path}/rows", folder)


def _positional_column_names(count: int) -> list[str]:
    """Generate positional column names, since user-defined names may be duplicated or contain special characters."""
    return [f"column_{i}" for i in range(count)]


def _format_csv_value(
    value: Column, data_type: DataType, is_single_column: bool
) -> Column:
    """Format nested values as JSON, binary as hex and doubles in plain notation (12345678.9, not 1.23456789E7)."""
    type_name = data_type.typeName()
    string_value = value.cast("string")
    if type_name == "double":
        return when(
            string_value.contains("E"),
            call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT)),
        ).otherwise(string_value)
    if type_name == "string" and is_single_column:
        return regexp_replace(value, r"\A(?=\\+N\z)", r"\\")
    if type_name in _JSON_TYPES:
        return to_json(
            value, {"ignoreNullFields": "false", **_TIMESTAMP_FORMAT_OPTIONS}
        )
    if type_name == "binary":
        return F.hex(value)
    return string_value if type_name in _TEXT_TYPES else value


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    renamed_df = df.toDF(*_positional_column_names(len(df.columns)))
    is_single_column = len(df.columns) == 1
    formatted_df = renamed_df.select(
        *(
            _format_csv_value(col(field.name), field.dataType, is_single_column)
            for field in renamed_df.schema
        )
    )
    return formatted_df.toDF(*df.columns).write.options(
        **_CSV_DIALECT, nullValue=_SINGLE_COLUMN_NULL_VALUE if is_single_column else ""
    )


def write_csv_file(report_df: DataFrame, path: str) -> None:
    """Write a small report to a single CSV file, preserving row order and overwriting any existing file."""
    spark = report_df.sparkSession
    indexed_df = report_df.withColumn("_row", monotonically_increasing_id())
    single_partition_df = (
        indexed_df.coalesce(1).sortWithinPartitions("_row").drop("_row")
    )
    with files.staging_folder(
        spark, files.qualify_path(spark, path).rpartition("/")[0]
    ) as staging_path:
        _csv_writer(single_partition_df).options(**_UNSPLIT_FILE_OPTIONS).csv(
            f"{staging_path}/rows"
        )
        (part_file,) = files.glob_paths(spark, f"{staging_path}/rows/part-*")
        files.publish(spark, part_file, path, replace=True)


def export_csv(df: DataFrame, folder: str, *, compress: bool = False) -> None:
    """Export a DataFrame of any size as CSV files with headers, optionally gzipped, replacing the previous export."""
    with _stage_export(df.sparkSession, folder) as staging_path:
        _csv_writer(df).options(**(_COMPRESSED_FILE_OPTIONS if compress else {})).csv(
            staging_path
        )


def _csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Build a CSV reader with a random ``nullValue``, as Spark otherwise reads quoted empty strings as null."""
    return spark.read.schema(schema).options(
        **_CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by this module with the given schema. Types that CSV doesn't support remain strings."""
    column_names = _positional_column_names(len(schema))
    column_types = [
        StringType() if field.dataType.typeName() in _TEXT_TYPES else field.dataType
        for field in schema
    ]
    reader = _csv_reader(
        spark, StructType(list(map(StructField, column_names, column_types)))
    )
    df = reader.csv(
        path,
        mode="FAILFAST",
        recursiveFileLookup=True,
        nullValue=_SINGLE_COLUMN_NULL_VALUE if len(column_names) == 1 else None,
    )
    if column_types == [StringType()]:
        df = df.select(regexp_replace(column_names[0], r"\A\\(?=\\+N\z)", ""))
    return df.toDF(*schema.names)


def read_csv_lines(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with different column counts, treating headers as data. Short rows are padded with nulls."""
    return _csv_reader(spark, schema).csv(paths, header=False)


def export_json_lines(df: DataFrame, folder: str, *, compress: bool = False) -> None:
    """Export a DataFrame as JSON Lines with explicit nulls, optionally gzipped, replacing the previous export."""
    with _stage_export(df.sparkSession, folder) as staging_path:
        df.write.options(**(_COMPRESSED_FILE_OPTIONS if compress else {})).json(
            staging_path, ignoreNullFields=False
        )


def write_json_arrays(
    df: DataFrame, folder: str, row_json: Column, order: Sequence[str]
) -> None:
    """Write one JSON array per ``file_id`` to a new folder; ``row_json`` is each row's JSON string.

    The brackets and commas are added row by row, so no file is ever held in memory.
    """
    file_window = Window.partitionBy("file_id").orderBy(*order)
    prefix = when(lag("file_id").over(file_window).isNull(), "[\n").otherwise("")
    suffix = when(lead("file_id").over(file_window).isNull(), "\n]").otherwise(",")
    (
        df.withColumns({"_opening": prefix, "_closing": suffix})
        .sortWithinPartitions("file_id", *order)
        .select("file_id", concat("_opening", row_json, "_closing"))
        .write.options(**_UNSPLIT_FILE_OPTIONS)
        .partitionBy("file_id")
        .text(folder)
    )
