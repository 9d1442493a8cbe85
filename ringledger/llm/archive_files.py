"""Stream the records of web archive files inside a task: ARC versions 1 and 2 in, WARC 1.1 out and back in."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# The fields of an ARC header line by version. Old crawlers left blanks in URLs and content types,
# so the fields are told apart by the address and date between those two.
_ARC_COMMON_FIELDS = (
    rb"(?P<url>.*?) (?P<address>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<media_type>.*?)"
)
_ARC_HEADERS = {
    b"1": re.compile(_ARC_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _ARC_COMMON_FIELDS
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+) (?P<file>\S+)"
        + rb" (?P<length>\d{1,18})\r?\n"
    ),
}
_CHUNK_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"


class CorruptArchiveError(ValueError):
    """The file can't be read beyond this point."""


# What reading a damaged or cut-off file can raise, as opposed to a failure of the storage.
CORRUPTION_ERRORS = (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Hadoop spells it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """A file's bytes as a stream, decompressed if it is made of gzip members."""
    file_system, location = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(location, compression=None), _CHUNK_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


@contextmanager
def create_archive(path: str) -> Iterator[BinaryIO]:
    """A file that gets its name only when it is whole, so a lost or repeated task leaves no partial one in sight."""
    file_system, location = _resolve_filesystem(path)
    folder = location.rpartition("/")[0]
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    file_system.move(draft, location)


def _read_exact(stream: BinaryIO, length: int) -> bytes:
    """Reading in chunks keeps a corrupt length from claiming memory that the file can't fill."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _CHUNK_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"the last record lacks {length} of its declared bytes"
            )
        length -= len(chunks[-1])
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with the blank line after it, and its payload. Anything else is all payload."""
    blank_line = (
        re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    )
    at = blank_line.end() if blank_line else 0
    return block[:at], block[at:]


def sha1_digest(content: bytes) -> str:
    """A digest as WARC headers spell it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class ArcRecord:
    """A record's offset in the uncompressed file, its header's fields, and its content."""

    offset: int
    url: str
    address: str
    date: str
    media_type: str
    content: bytes


def _percent_encode(field: bytes, also: str = "") -> str:
    return quote(field, safe="%/:?#[]@!$&'()*+,;=" + also)


def _read_arc_record(
    stream: BinaryIO, offset: int, line: bytes, version: bytes
) -> ArcRecord:
    fields = _ARC_HEADERS[version].fullmatch(line)
    if not fields:
        raise CorruptArchiveError(
            f"no header of version {version.decode()} at offset {offset}"
        )
    digits = fields["date"].ljust(14, b"0")
    try:
        date = datetime(
            int(digits[:4]), *(int(digits[at : at + 2]) for at in range(4, 14, 2))
        )
    except ValueError as error:
        raise CorruptArchiveError(f"an impossible date at offset {offset}") from error
    url = _percent_encode(fields["url"])
    address = _percent_encode(fields["address"])
    media_type = _percent_encode(fields["media_type"], ' "')
    return ArcRecord(
        offset,
        url,
        address,
        f"{date.isoformat()}Z",
        media_type,
        _read_exact(stream, int(fields["length"])),
    )


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file. The first describes the file, and names the version of all other headers.

    Content is taken by its declared length, so it may hold anything, even text that looks like a header.
    """
    offset, version = 0, None
    while line := stream.readline():
        if line.strip():
            describes_file = line.startswith(b"filedesc:")
            if not (version or describes_file):
                raise CorruptArchiveError("the file doesn't start with its description")
            # The fields of version 1 begin and end a header of either version.
            record = _read_arc_record(
                stream, offset, line, b"1" if describes_file else version
            )
            if describes_file:
                version = record.content.partition(b" ")[0]
                if version not in _ARC_HEADERS:
                    raise CorruptArchiveError(f"an unknown version at offset {offset}")
            yield record
            offset += len(record.content)
        offset += len(line)


def encode_warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """A WARC record as a gzip member of its own, with its length and block digest. Null headers are left out."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    head = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block),
        compresslevel=4,
        mtime=0,
    )


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by their names in lower case, and the block of each record. SHA-1 block digests are verified."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while line.startswith(b"WARC/") and (field := stream.readline().strip()):
            name, _, value = field.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError(f"no WARC record at {line[:40]!r}")
        block = _read_exact(stream, int(headers["content-length"]))
        declared = headers.get("warc-block-digest", "")
        if re.fullmatch("sha1:[A-Z2-7]{32}", declared) and declared != sha1_digest(
            block
        ):
            raise CorruptArchiveError(
                f"the block of {headers.get('warc-record-id')} doesn't match its digest"
            )
        yield headers, block
