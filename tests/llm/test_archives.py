import base64
import gzip
import hashlib
import io

import pytest

from ringledger.llm import archive_files, archives
from tests.comparing import rows

# The captures are synthetic, and some files are intentionally corrupt.
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
FAKE_HEADER_PAYLOAD = b"\nhttp://decoy.example/ 1.1.1.1 19990101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def make_arc_records(version, *captures):
    def encode_record(url, date, media_type, content):
        v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
        return (
            f"{url} 192.0.2.1 {date} {media_type}{v2_fields} {len(content)}\n".encode()
            + content
            + b"\n"
        )

    file_header = (
        "filedesc://crawl.arc",
        "19960923142103",
        "text/plain",
        b"%d 0 test\nURL ...\n" % version,
    )
    return [encode_record(*capture) for capture in (file_header, *captures)]


def make_capture(name, day, payload):
    return (
        f"http://example.com/{name}",
        f"199611{day:02d}142103",
        "text/html",
        HTTP_HEADERS + payload,
    )


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_parses_headers_by_version_and_content_by_length(version):
    nonstandard_capture = (
        "http://example.com/a b é",
        "199611041421",
        "text/html; charset=x",
        FAKE_HEADER_PAYLOAD,
    )
    content = b"".join(
        make_arc_records(version, nonstandard_capture, make_capture("next", 5, b""))
    )
    _, first, second = archive_files.read_arc(io.BytesIO(content))
    assert (first.url, first.date) == (
        "http://example.com/a%20b%20%C3%A9",
        "1996-11-04T14:21:00Z",
    )
    assert (first.media_type, first.content) == (
        "text/html; charset=x",
        FAKE_HEADER_PAYLOAD,
    )
    assert content[second.offset :].startswith(b"http://example.com/next ")


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_handles_very_long_header_line(version):
    captures = make_capture("%C3%A9" * 200_000, 1, b"long"), make_capture(
        "next", 2, b"short"
    )
    content = b"".join(make_arc_records(version, *captures))
    _, *records = archive_files.read_arc(io.BytesIO(content))
    assert [(record.url, record.content) for record in records] == [
        (url, block) for url, *_, block in captures
    ]
    assert content[records[1].offset :].startswith(b"http://example.com/next ")


@pytest.mark.parametrize(
    "records",
    [
        make_arc_records(1, make_capture("a", 1, b"x"))[1:],
        make_arc_records(3),
        make_arc_records(2) + make_arc_records(1, make_capture("a", 1, b"x"))[1:],
        make_arc_records(1, make_capture("a", 31, b"x")),
        make_arc_records(1)
        + [b"http://example.com/ 0 19961104142103 text/html 999999999999999\nshort"],
    ],
)
def test_read_arc_raises_on_corrupt_archive(records):
    with pytest.raises(archive_files.CorruptArchiveError):
        list(archive_files.read_arc(io.BytesIO(b"".join(records))))


def test_read_warc_raises_on_block_digest_mismatch():
    record = gzip.decompress(
        archive_files.encode_warc_record({"WARC-Type": "resource"}, b"payload")
    )
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    ) and record.endswith(b"Length: 7\r\n\r\npayload\r\n\r\n")
    with pytest.raises(archive_files.CorruptArchiveError):
        list(
            archive_files.read_warc(io.BytesIO(record.replace(b"payload", b"PAYLOAD")))
        )


def test_convert_arc_to_warc_deduplicates_payloads_across_files(spark, tmp_path):
    source_dir = tmp_path / "old crawl 100%"
    large_payload = bytes(range(256)) * 20_000
    (source_dir / "deep").mkdir(parents=True)
    dns_capture = ("dns:example.com", "19961101000000", "text/dns", FAKE_HEADER_PAYLOAD)
    v1_records = make_arc_records(
        1,
        make_capture("late", 9, FAKE_HEADER_PAYLOAD),
        make_capture("empty", 1, b""),
        make_capture("empty", 1, b""),
        dns_capture,
    )
    (source_dir / "a.arc").write_bytes(b"".join(v1_records))
    v2_records = make_arc_records(
        2,
        make_capture("early", 2, FAKE_HEADER_PAYLOAD),
        make_capture("long", 3, large_payload),
    )
    (source_dir / "deep" / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    records_to_truncate = make_arc_records(
        1,
        make_capture("saved", 4, large_payload),
        make_capture("lost", 1, FAKE_HEADER_PAYLOAD),
    )
    (source_dir / "cut.arc.gz").write_bytes(
        b"".join(map(gzip.compress, records_to_truncate))[:-40]
    )

    summaries = archives.convert_arc_to_warc(
        spark, str(source_dir), str(tmp_path / "new")
    ).collect()
    assert sorted(
        (row.warc_path.partition("/new/")[2], *row[2:5], bool(row.damage))
        for row in summaries
    ) == [
        ("a.arc.warc.gz", 1, 2, 1, False),
        ("cut.warc.gz", 0, 1, 0, True),
        ("deep/b.warc.gz", 2, 0, 0, False),
    ]
    records = archives.read_warc_records(spark, str(tmp_path / "new")).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(records) == 10
    captures = [
        (record, records_by_id[record.refers_to or record.record_id])
        for record in records
        if record.url
    ]
    assert sorted(
        (capture.url.rpartition("/")[2], capture.record_type, original.payload)
        for capture, original in captures
    ) == [
        ("dns:example.com", "resource", FAKE_HEADER_PAYLOAD),
        ("early", "response", FAKE_HEADER_PAYLOAD),
        ("empty", "response", b""),
        ("empty", "revisit", b""),
        ("late", "revisit", FAKE_HEADER_PAYLOAD),
        ("long", "response", large_payload),
        ("saved", "revisit", large_payload),
    ]
    for capture, original in captures:
        assert (
            capture.payload_digest
            == "sha1:"
            + base64.b32encode(hashlib.sha1(original.payload).digest()).decode()
        )
        assert capture.record_type != "revisit" or (
            capture.http_head,
            capture.payload,
        ) == (HTTP_HEADERS.decode(), b"")

    rerun_df = archives.convert_arc_to_warc(
        spark, str(source_dir), str(tmp_path / "again"), min_revisit_bytes=1000
    )
    assert sum(row.revisits for row in rerun_df.collect()) == 1
    assert rows(
        archives.read_warc_records(spark, str(tmp_path / "again")), "record_id"
    ) == sorted(zip(records_by_id))
    with pytest.raises(FileExistsError):
        archives.convert_arc_to_warc(spark, str(source_dir), str(tmp_path / "new"))


def test_empty_directory_yields_no_records(spark, tmp_path):
    assert (
        archives.convert_arc_to_warc(
            spark, str(tmp_path), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert archives.read_warc_records(spark, str(tmp_path / "new")).collect() == []
