"""Read landing folders containing many small files, in batch or streaming mode."""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ringledger.session import create_child_session
from ringledger.sources import files

# Paths that Spark's readers ignore: hidden names at any level, and in-progress copies.
_HIDDEN_PATTERN = r"(?:^|/)(?:\.|_[^/=]*(?:/|$))|\._COPYING_$"


def create_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for small files, avoiding a read task per 32 files and a listing task per file."""
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    return create_child_session(spark, settings)


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list a folder's zero-byte files, returning each relative path as ``name``.

    One task lists the root, then subfolders are listed in parallel. Non-empty files are filtered out in each task.
    """
    uri = quote(
        re.sub(r"^s3[an]:", "s3:", files.qualify_path(spark, folder)), safe="/:@"
    )
    entry_type = pa.struct({"name": pa.string(), "is_folder": pa.bool_()})

    def expand_folders(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            yield batch.filter(~batch["is_folder"].to_numpy(zero_copy_only=False)).cast(
                pa.schema(entry_type)
            )
            for name in batch.filter(batch["is_folder"])["name"].to_pylist():
                path_info = file_system.get_file_info(f"{root}/{name}".rstrip("/"))
                selector = fs.FileSelector(
                    path_info.path, allow_not_found=True, recursive=recursive
                )
                entries = [
                    (info.path[len(root) + 1 :] or info.base_name, not info.is_file)
                    for info in (
                        [path_info]
                        if path_info.is_file
                        else file_system.get_file_info(selector)
                    )
                    if (info.size == 0 if info.is_file else not recursive)
                ]
                visible_entries = [
                    entry
                    for entry in entries
                    if not re.search(_HIDDEN_PATTERN, entry[0])
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(visible_entries, entry_type)
                )

    schema = "name string, is_folder boolean"
    root_df = spark.range(1, numPartitions=1).select(
        lit("").alias("name"), lit(True).alias("is_folder")
    )
    children_df = root_df.mapInArrow(partial(expand_folders, recursive=False), schema)
    repartitioned_df = children_df.repartition(
        spark.sparkContext.defaultParallelism, when(col("is_folder"), col("name"))
    )
    return repartitioned_df.mapInArrow(
        partial(expand_folders, recursive=True), schema
    ).select("name")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a reader that ingests every file once. By default, Spark skips files a week older than the newest."""
    reader = create_small_files_session(spark).readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
