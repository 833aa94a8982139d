"""Readers and writers for web archive files on any filesystem that Spark supports.

Python is used only to find record boundaries. A task holds one raw file in memory, which must be
under 2 GB, and decompresses it one record at a time.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import Any, BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventloom.errors import StoreError
from eventloom.llm.batches import Rows, map_rows
from eventloom.sources.filesystem import Location

# ARC header line fields for each version of the format. Old crawls have spaces in URLs and content
# types, so the patterns anchor on the date and the trailing length field.
_SHARED_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?) "
)
_VERSION_2_FIELDS = r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
_LENGTH_FIELD = r"(?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    2: re.compile(_SHARED_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD, re.ASCII),
    1: re.compile(_SHARED_FIELDS + _LENGTH_FIELD, re.ASCII),
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_NOT_PADDING = re.compile(rb"[^\0]")
_READ_BYTES = 1 << 20
# Deflate's maximum compression ratio is about 1000:1, so each chunk inflates to under 10 MB.
_INFLATE_BYTES = 8 << 10

_RECORD_SCHEMA = (
    "archive string, offset bigint, http_headers binary, payload binary, problem string"
)
_ARC_RECORD_SCHEMA = (
    f"{_RECORD_SCHEMA}, version int, url string, ip_address string, date string, content_type string, "
    "status string, checksum string, location string"
)
_WARC_RECORD_SCHEMA = f"{_RECORD_SCHEMA}, headers map<string, string>"

Records = Iterator[dict[str, Any]]


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files (version 1 or 2, plain or gzipped) under ``path``, one row per record.

    ``offset`` is in uncompressed bytes, and a field given as ``-`` is null. An HTTP response is
    split into ``http_headers``, including the blank line, and ``payload``. Corrupt data produces a
    row with ``problem`` set, and parsing resumes at the next valid header line.
    """
    return _read(spark, path, _parse_arc_records, _ARC_RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files like ``read_arc``, with a ``headers`` map keyed by lower-case name."""
    return _read(spark, path, _parse_warc_records, _WARC_RECORD_SCHEMA)


def write_gzip_members(
    records: DataFrame, content: Column, path: str, suffix: str, level: int = 3
) -> None:
    """Write each row's bytes as a separate gzip member, one file per task, to a new directory.

    Uses Spark's text writer so that a retried task leaves only one file. The writer appends a line
    separator to every row, so a NUL separator replaces each member's trailing zero byte.
    """

    def compress_rows(rows: Rows) -> Rows:
        for row in rows:
            member = gzip.compress(row["content"], level, mtime=0)
            if member[-1]:
                # The last byte is the high byte of the length; an empty member always ends in zero.
                member += gzip.compress(b"", mtime=0)
            yield {"member": member[:-1]}

    members = map_rows(
        records.select(content.alias("content")), compress_rows, "member binary"
    )
    members.select(col("member").cast("string")).write.text(path, "none", lineSep="\0")

    spark = records.sparkSession
    for name in Location(spark, path).names():
        if name.startswith("part-"):
            final_path = f"{path}/{name.removesuffix('.txt')}{suffix}"
            if not Location(spark, f"{path}/{name}").move_to(final_path):
                raise StoreError(f"could not name the archive {final_path}")


def _read(
    spark: SparkSession, path: str, parse: Callable[[BinaryIO], Records], schema: str
) -> DataFrame:
    def parse_files(files: Rows) -> Rows:
        for file in files:
            stream = io.BytesIO(file["content"])
            if file["content"].startswith(b"\x1f\x8b"):
                stream = io.BufferedReader(
                    _ChunkedByteStream(_decompress_gzip_members(file["content"]))
                )
            try:
                for record in parse(stream):
                    yield {"archive": file["path"], **record}
            except (EOFError, zlib.error):
                yield {"archive": file["path"], "problem": "broken compression"}

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_rows(files.select("path", "content"), parse_files, schema)


def _decompress_gzip_members(compressed: bytes) -> Iterator[bytes]:
    """Decompress gzip members in chunks. ``GzipFile`` takes twice as long on per-record members."""
    position = 0
    while match := _NOT_PADDING.search(compressed, position):
        position = match.start()
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            if not (chunk := compressed[position : position + _INFLATE_BYTES]):
                raise EOFError("the last gzip member is cut off")
            yield decompressor.decompress(chunk)
            position += len(chunk) - len(decompressor.unused_data)


class _ChunkedByteStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(chunk), len(buffer))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _parse_arc_records(stream: BinaryIO) -> Records:
    version, offset, is_resyncing = None, 0, False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        # Files may be concatenated, so every version block resets the format version.
        is_version_block = line.startswith(b"filedesc:")
        fields = _parse_arc_header(line, None if is_version_block else version)
        if fields is None:
            if not is_resyncing:
                yield {"offset": start, "problem": "unreadable header"}
            is_resyncing = True
            continue

        length = int(fields.pop("length"))
        block = _read_up_to(stream, length)
        terminator = b""
        if is_version_block:
            version = fields["version"] = {b"1 ": 1, b"2 ": 2}.get(
                block[:2], fields["version"]
            )
        else:
            terminator = stream.readline()
        offset += len(block) + len(terminator)
        problem = _check_record_length(block, length, terminator)
        is_resyncing = problem is not None
        yield {
            "offset": start,
            "problem": problem,
            **fields,
            **_split_http_message(block),
        }


def _parse_arc_header(line: bytes, version: int | None) -> dict[str, Any] | None:
    try:
        text = line.decode()
    except UnicodeDecodeError:
        text = line.decode("latin-1")
    for candidate_version in _ARC_HEADERS if version is None else (version,):
        if match := _ARC_HEADERS[candidate_version].fullmatch(text):
            fields = {
                name: None if v == "-" else v for name, v in match.groupdict().items()
            }
            return {"version": candidate_version, **fields}
    return None


def _parse_warc_records(stream: BinaryIO) -> Records:
    offset, is_resyncing = 0, False
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        headers = {}
        if line.startswith(b"WARC/"):
            headers, header_bytes = _parse_warc_headers(stream)
            offset = offset + header_bytes
            is_resyncing = False
        if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
            if not is_resyncing:
                yield {"offset": start, "problem": "unreadable header"}
            is_resyncing = True
            continue

        length = int(headers["content-length"])
        block = _read_up_to(stream, length)
        terminator = stream.readline()
        offset += len(block) + len(terminator)
        problem = _check_record_length(block, length, terminator)
        is_resyncing = problem is not None
        yield {
            "offset": start,
            "problem": problem,
            "headers": headers,
            **_split_http_message(block),
        }


def _parse_warc_headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Return the header fields up to the blank line, and the number of bytes read."""
    lines = [stream.readline()]
    while lines[-1].strip():
        lines.append(stream.readline())
    block = b"".join(lines)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", block.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in fields if colon}, len(
        block
    )


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, as a corrupt length may exceed available memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _check_record_length(
    block: bytes, declared_length: int, terminator: bytes
) -> str | None:
    if len(block) < declared_length:
        return "cut off"
    return "wrong length" if terminator.strip() else None


def _split_http_message(block: bytes) -> dict[str, bytes]:
    blank_line = _BLANK_LINE.search(block) if block.startswith(b"HTTP/") else None
    header_end = blank_line.end() if blank_line else 0
    return {"http_headers": block[:header_end], "payload": block[header_end:]}
