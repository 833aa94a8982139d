"""Tests for ARC to WARC conversion. Crawls are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib

import pytest

from eventloom.errors import InputError
from eventloom.llm.arc_to_warc import (
    convert_archives,
    get_http_header,
    resolve_revisits,
)
from eventloom.llm.archive_files import read_arc, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
BINARY_PAYLOAD = bytes(range(256)) * 4
# A payload containing lines that look like ARC and WARC record headers.
FAKE_HEADER_PAYLOAD = (
    b"\nhttp://x.example/ 0.0.0.0 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(version, url, block, date="19961104142103", length=None):
    v2_fields = "200 - - 0 crawl.arc " if version == 2 else ""
    size = len(block) if length is None else length
    return (
        f"{url} 192.0.2.1 {date} text/html {v2_fields}{size}\n".encode() + block + b"\n"
    )


def make_arc_file(version, *records):
    description = f"{version} 0 test\nURL IP-address Archive-date\n".encode()
    return [make_arc_record(version, "filedesc://crawl.arc", description), *records]


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def read_warc_records(warc_dir):
    """Parse one (headers, block) record per gzip member, without using the reader under test."""
    records = []
    for path in warc_dir.glob("*.warc.gz"):
        for member in filter(None, iter_gzip_members(path.read_bytes())):
            raw_headers, body = member.split(b"\r\n\r\n", 1)
            version, *lines = raw_headers.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            )
            records.append((headers, body[:-4]))
    return records


def compute_sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture
def source(tmp_path):
    (tmp_path / "arc").mkdir()
    return tmp_path / "arc"


def test_converts_arc_v1_and_v2_to_valid_warc(spark, source, tmp_path):
    v1_records = make_arc_file(
        1,
        make_arc_record(
            1, "http://a.example/a b", HTTP_HEADER + FAKE_HEADER_PAYLOAD, "199611041421"
        ),
    )
    v2_records = make_arc_file(
        2,
        make_arc_record(2, "http://b.example/é", HTTP_HEADER),
        make_arc_record(2, "ftp://c.example/", BINARY_PAYLOAD),
    )
    (source / "one.arc").write_bytes(b"".join(v1_records))
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))

    assert convert_archives(
        spark, str(source), str(tmp_path / "warc"), strict=True
    ).isEmpty()
    records = read_warc_records(tmp_path / "warc")
    by_uri = {
        headers.get("WARC-Target-URI"): (headers, block) for headers, block in records
    }
    assert {uri: headers["WARC-Type"] for uri, (headers, _) in by_uri.items()} == {
        None: "warcinfo",
        "http://a.example/a%20b": "response",
        "http://b.example/é": "response",
        "ftp://c.example/": "resource",
    }
    assert len({headers["WARC-Record-ID"] for headers, _ in records}) == 5
    assert all(
        headers["WARC-Block-Digest"] == compute_sha1_digest(block)
        for headers, block in records
    )
    assert by_uri["ftp://c.example/"][1] == BINARY_PAYLOAD

    headers, block = by_uri["http://a.example/a%20b"]
    source_uri = f"file:{source}/one.arc#{len(v1_records[0])}"
    assert block == HTTP_HEADER + FAKE_HEADER_PAYLOAD and headers[
        "WARC-Payload-Digest"
    ] == compute_sha1_digest(FAKE_HEADER_PAYLOAD)
    assert (
        headers["WARC-Record-ID"]
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_uri).urn}>"
    )
    assert headers["WARC-Date"] == "1996-11-04T14:21:00Z"
    assert headers["WARC-IP-Address"] == "192.0.2.1"


def test_handles_large_empty_padded_and_corrupt_gzip_members(spark, source):
    payloads = [random.Random(1).randbytes(50_000), bytes(3_000_000), b"short"]
    records = make_arc_file(
        1, *(make_arc_record(1, "ftp://a.example/", payload) for payload in payloads)
    )
    members = [
        gzip.compress(record) + gzip.compress(b"") + bytes(9) for record in records
    ]
    bad_checksum_member = bytearray(
        gzip.compress(make_arc_record(1, "ftp://b.example/", b"lost"))
    )
    bad_checksum_member[-5] ^= 1
    (source / "one.arc.gz").write_bytes(b"".join([*members, bad_checksum_member]))

    _, *valid_rows, corrupt_row = read_arc(spark, str(source)).collect()
    assert [(row.payload, row.problem) for row in valid_rows] == [
        (p, None) for p in payloads
    ]
    assert corrupt_row.problem == "broken compression"


def test_deduplicates_payloads_as_revisits_of_earliest_capture(
    spark, source, tmp_path, hot_groups
):
    def make_capture(year, payload):
        http_header = f"HTTP/1.0 200 OK\nX-Year: {year}\n\n".encode()
        return make_arc_record(
            1, "http://a.example/", http_header + payload, f"{year}0101000000"
        )

    large = BINARY_PAYLOAD[:1000]
    small = BINARY_PAYLOAD[:999]
    captures = [(2003, large), (2001, large), (2001, large), (2002, large)]
    captures += [(2004, small), (2005, small)]
    (source / "one.arc").write_bytes(
        b"".join(make_arc_file(1, *(make_capture(*args) for args in captures)))
    )
    convert_archives(spark, str(source), str(tmp_path / "warc"))

    records_df = read_warc(spark, str(tmp_path / "warc"))
    resolved_df = resolve_revisits(records_df, year=get_http_header("x-year"))
    result_df = resolved_df.select(
        "own.year", "record_type", "original.year", "original.payload_bytes"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("2001", "response", "2001", 1000),
        ("2001", "revisit", "2001", 1000),
        ("2002", "revisit", "2001", 1000),
        ("2003", "revisit", "2001", 1000),
        ("2004", "response", "2004", 999),
        ("2005", "response", "2005", 999),
    ]
    assert sum(large in block for _, block in read_warc_records(tmp_path / "warc")) == 1


def test_reports_corrupt_records_and_converts_valid_ones(spark, source, tmp_path):
    records = make_arc_file(
        1,
        b"not a header\nnor this\n",
        make_arc_record(
            1,
            "http://short.example/",
            HTTP_HEADER + b"too long\nfor its length",
            length=40,
        ),
        make_arc_record(1, "http://date.example/", HTTP_HEADER, date="19961399000000"),
        make_arc_record(1, "http://sound.example/", HTTP_HEADER + b"fine"),
        make_arc_record(1, "http://cut.example/", HTTP_HEADER, length=10**15),
    )
    (source / "one.arc").write_bytes(b"".join(records))
    (source / "two.arc.gz").write_bytes(gzip.compress(b"".join(make_arc_file(1)))[:-12])

    rejected_df = convert_archives(spark, str(source), str(tmp_path / "warc"))
    assert sorted(row.problem for row in rejected_df.collect()) == [
        "broken compression",
        "cut off",
        "impossible date",
        "unreadable header",
        "wrong length",
    ]
    converted_uris = {
        headers.get("WARC-Target-URI")
        for headers, _ in read_warc_records(tmp_path / "warc")
    }
    assert converted_uris == {None, "http://sound.example/"}
    with pytest.raises(InputError):
        convert_archives(spark, str(source), str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()


def test_reads_concatenated_files_with_mixed_versions(spark, source):
    arc_files = [
        make_arc_file(v, make_arc_record(v, f"http://v{v}.example/", HTTP_HEADER))
        for v in (2, 1)
    ]
    (source / "joined.arc").write_bytes(b"".join(arc_files[0] + arc_files[1]))
    result_df = (
        read_arc(spark, str(source))
        .filter("url like 'http%'")
        .select("version", "status")
    )
    assert result_df.collect() == [(2, "200"), (1, None)]


def test_converts_payload_larger_than_16_mb(spark, source, tmp_path):
    payload = BINARY_PAYLOAD * 17_000
    records = make_arc_file(
        1, make_arc_record(1, "http://a.example/", HTTP_HEADER + payload)
    )
    (source / "one.arc.gz").write_bytes(gzip.compress(b"".join(records), 1))
    convert_archives(spark, str(source), str(tmp_path / "warc"))
    assert HTTP_HEADER + payload in [
        block for _, block in read_warc_records(tmp_path / "warc")
    ]


def test_empty_input_produces_no_records(spark, source, tmp_path):
    assert convert_archives(spark, str(source), str(tmp_path / "warc")).isEmpty()
    assert resolve_revisits(read_warc(spark, str(tmp_path / "warc"))).isEmpty()
