"""Convert legacy ARC web archives to WARC, deduplicating identical payloads.

Payloads are never shuffled. The first pass extracts capture metadata and payload digests, which Spark
groups by digest to find duplicates. The second pass rewrites each file using only that file's list of
duplicates. Tasks stream their files, so they hold one record in memory at a time.
"""

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    struct,
    substr,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringledger.llm import archive_files
from ringledger.llm.archive_files import ArcRecord, sha1_digest, split_http
from ringledger.llm.groups import with_group_totals
from ringledger.llm.tasks import SLICE_BYTES, ship_library
from ringledger.operators.skew import get_shuffle_partitions
from ringledger.session import materialize
from ringledger.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = (
    "path string, offset long, record_id string, url string, date string, http_head string, "
    "payload_bytes long, payload_sha256 binary"
)
_CONVERSION_SCHEMA = "arc_path string, warc_path string, responses long, revisits long, resources long, damage string"
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, refers_to string, "
    "payload_digest string, http_head string, payload binary"
)


def _list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{{{extension},{extension}.gz}}"
    )
    return reader.format("binaryFile").load(folder).select("path")


def _flat_map_files(
    files_df: DataFrame, process_file: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Call ``process_file`` with each row's columns as keyword arguments, emitting size-bounded Arrow batches."""
    ship_library(files_df.sparkSession)
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_row in (
            file_row.as_py()
            for batch in batches
            for file_row in batch.to_struct_array()
        ):
            for row in process_file(**file_row):
                rows.append(row)
                buffered_bytes += sum(
                    len(value) for value in row if isinstance(value, str | bytes)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files_df.mapInArrow(process_partition, schema)


def _record_id(path: str, record: ArcRecord) -> str:
    """Derive a deterministic record ID from the file name, offset, date and URL, so it is stable across runs."""
    name = f"{path.rpartition('/')[2]} {record.offset} {record.date} {record.url}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _list_captures(path: str) -> Iterator[tuple]:
    """Yield metadata for each HTTP response in a file. Stops at any corruption, which the second pass reports."""
    with archive_files.open_archive(path) as stream, suppress(
        *archive_files.CORRUPTION_ERRORS
    ):
        for record in archive_files.read_arc(stream):
            http_head, payload = split_http(record.content)
            if http_head:
                id_fields = (
                    path,
                    record.offset,
                    _record_id(path, record),
                    record.url,
                    record.date,
                )
                yield *id_fields, http_head.decode("latin-1"), len(
                    payload
                ), hashlib.sha256(payload).digest()


def _as_warc(
    record: ArcRecord, original: Mapping[str, str] | None, file_name: str
) -> tuple[dict, bytes]:
    """Return the type-specific WARC headers and content block for an ARC record."""
    if record.url.startswith("filedesc:"):
        description = " ".join(record.content.decode("latin-1").split())
        block = f"format: WARC File Format 1.1\r\nconverted-from: {record.url}\r\ndescription: {description}\r\n"
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return headers, block.encode()
    http_head, payload = split_http(record.content)
    headers = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": (
            None if record.address in ("-", "0", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if http_head else record.media_type
        ),
    }
    if original is None:
        return headers, record.content
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return headers | revisit_headers, http_head


def _convert_file(
    path: str, warc_path: str, revisits: list[dict] | None
) -> Iterator[tuple]:
    originals = {revisit["offset"]: revisit for revisit in revisits or ()}
    type_counts = Counter()
    error_message = None
    with archive_files.open_archive(path) as source, archive_files.create_archive(
        warc_path
    ) as target:
        try:
            for record in archive_files.read_arc(source):
                headers, block = _as_warc(
                    record, originals.get(record.offset), warc_path.rpartition("/")[2]
                )
                id_headers = {
                    "WARC-Record-ID": _record_id(path, record),
                    "WARC-Date": record.date,
                }
                target.write(
                    archive_files.encode_warc_record(headers | id_headers, block)
                )
                type_counts[headers["WARC-Type"]] += 1
        except archive_files.CORRUPTION_ERRORS as error:
            error_message = str(error)
    yield path, warc_path, type_counts["response"], type_counts["revisit"], type_counts[
        "resource"
    ], error_message


def convert_arc_to_warc(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    *,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Recursively convert the ``.arc`` and ``.arc.gz`` files in ``arc_folder`` to ``.warc.gz`` in a new folder.

    The ARC file header becomes a ``warcinfo`` record, HTTP captures become ``response`` records, and other
    captures become ``resource`` records. Responses with identical payloads of at least ``min_revisit_bytes``
    (by default including empty ones) are deduplicated: the first is kept and the rest become ``revisit``
    records. ``precedence`` is the sort expression over ``url``, ``date`` and ``http_head``. It defaults to
    the date, with ties broken by file path and offset.

    Returns one row per file: ``arc_path``, ``warc_path``, the counts of ``responses``, ``revisits`` and
    ``resources``, and ``damage``. A corrupt file is converted up to the first error, which is reported in
    ``damage``. The result is empty if the folder contains no archives.

    Raises:
        FileExistsError: ``warc_folder`` already exists.
    """
    files_df = _list_files(spark, arc_folder, "arc")
    source = files.qualify_path(spark, arc_folder)
    target = files.make_folder(spark, warc_folder)
    captures = _flat_map_files(files_df, _list_captures, _CAPTURE_SCHEMA).where(
        col("payload_bytes") >= min_revisit_bytes
    )
    sort_key = struct(
        (col("date") if precedence is None else precedence).alias("rank"),
        "path",
        "offset",
        "record_id",
        "url",
        "date",
    )
    ranked = materialize(captures.select("payload_sha256", sort_key.alias("own")))
    with_originals = with_group_totals(
        ranked, ["payload_sha256"], "own.record_id", first=F.min("own")
    )
    revisit = struct("own.offset", "first.record_id", "first.url", "first.date")
    revisits_by_file = (
        with_originals.where(col("own") != col("first"))
        .groupBy("own.path")
        .agg(collect_list(revisit).alias("revisits"))
    )

    relative_path = regexp_replace(
        substr("path", lit(len(source) + 1)), r"\.arc\.gz$", ""
    )
    conversions = files_df.withColumn(
        "warc_path", concat(lit(target), relative_path, lit(".warc.gz"))
    ).join(revisits_by_file, "path", "left")
    # Each row represents a whole file to convert, so Spark must not coalesce partitions by size.
    return materialize(
        _flat_map_files(
            conversions.repartition(get_shuffle_partitions(conversions)),
            _convert_file,
            _CONVERSION_SCHEMA,
        )
    )


def _list_records(path: str) -> Iterator[tuple]:
    with archive_files.open_archive(path) as stream:
        for headers, block in archive_files.read_warc(stream):
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            header_names = (
                "type",
                "record-id",
                "target-uri",
                "date",
                "refers-to",
                "payload-digest",
            )
            yield path, *(
                headers.get(f"warc-{name}") for name in header_names
            ), http_head.decode("latin-1"), payload


def read_warc_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files, one row per record. A corrupt file fails the read.

    Each row has the file's ``path``, the headers ``record_type``, ``record_id``, ``url``, ``date``, ``refers_to``
    and ``payload_digest`` (null if missing), and the content block split into ``http_head`` and ``payload``.
    """
    return _flat_map_files(
        _list_files(spark, folder, "warc"), _list_records, _RECORD_SCHEMA
    )
