"""Conversion of legacy ARC archives to WARC 1.1.

ARC has no record ids, types or digests, and uses its own date format. These fields are derived with
deterministic Spark expressions, so a retried task writes the same bytes. Duplicate payloads are
stored once and referenced by revisit records.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    decode,
    format_string,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from eventloom.errors import InputError
from eventloom.functions.values import make_struct
from eventloom.llm.archive_files import read_arc, write_gzip_members
from eventloom.llm.expressions import let
from eventloom.llm.groups import join_groups_with_salting
from eventloom.runtime import checkpoint

MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Base32 alphabets: the one Spark's conv() emits, and the RFC 4648 one that WARC digests use.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_WARC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    strict: bool = False,
) -> DataFrame:
    """Convert the ARC files under ``source`` to ``.warc.gz`` files in the new directory ``target``.

    A version block becomes ``warcinfo``, an HTTP response ``response``, and anything else
    ``resource``. Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the one with the lowest ``precedence`` keeps its payload and the others become
    ``revisit`` records. ``precedence`` is an expression over the ``read_arc`` columns and defaults
    to the date; nulls sort last and ties are broken by record id.

    Empty and large payloads are supported, every occurrence of a repeated record is converted, and
    missing fields are omitted. Input with no records produces a directory with no archives. Returns
    the ``archive``, ``offset`` and ``problem`` of each corrupt record that could not be converted;
    with ``strict``, any such record raises an error before anything is written.
    """
    captures = _with_warc_fields(read_arc(spark, source))
    rank = col("warc_date") if precedence is None else precedence
    is_valid = col("problem").isNull()
    can_dedup = (col("type") == "response") & (F.length("payload") >= min_revisit_bytes)
    # Archives record SHA-1 digests, but SHA-1 has known collisions, so deduplicate on SHA-256.
    content_hash = unhex(sha2(when(can_dedup & is_valid, col("payload")), 256))
    captures = captures.withColumn(
        "content", coalesce(content_hash, col("id").cast("binary"))
    )

    sort_key = struct(
        rank.isNull().alias("unranked"), rank.alias("rank"), "id", "uri", "warc_date"
    )
    index = checkpoint(
        captures.select(
            "archive", "offset", "problem", "content", sort_key.alias("claim")
        )
    )
    rejected = index.filter(~is_valid).select("archive", "offset", "problem")
    if strict and (first := rejected.first()):
        raise InputError(f"{first.problem} in {first.archive} at byte {first.offset}")

    duplicates = (
        index.filter(is_valid)
        .groupBy("content")
        .agg(F.min("claim").alias("original"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    records = join_groups_with_salting(
        captures.filter(is_valid), duplicates, ["content"], "captures", "id"
    )
    write_gzip_members(records, _build_warc_record(), target, ".warc.gz")
    return rejected


def resolve_revisits(records: DataFrame, **extra_fields: Column) -> DataFrame:
    """Resolve each response and revisit from ``read_warc`` to its original payload's metadata.

    Returns ``record_id``, ``record_type`` and the structs ``own`` and ``original``, each with
    ``payload_bytes``, ``payload_sha1`` and the ``extra_fields``, all computed from the stored data.
    A response is its own original; ``original`` is null for a revisit whose target is missing.
    """
    headers = col("headers")
    is_response = col("record_type") == "response"
    payload_info = make_struct(
        payload_bytes=F.length("payload").cast("long"),
        payload_sha1=sha1("payload"),
        **extra_fields,
    )
    summaries = checkpoint(
        records.filter(col("problem").isNull())
        .select(
            headers["warc-record-id"].alias("record_id"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "original_id"
            ),
            payload_info.alias("own"),
        )
        .filter(col("record_type").isin("response", "revisit"))
    )
    responses = summaries.filter(is_response)
    revisits = summaries.filter(~is_response)
    revisit_counts = revisits.groupBy("original_id").agg(count("*").alias("revisits"))
    originals = (
        responses.select(
            col("record_id").alias("original_id"), col("own").alias("original")
        )
        .join(revisit_counts, "original_id")
        .dropDuplicates(["original_id"])
    )
    resolved = join_groups_with_salting(
        revisits, originals, ["original_id"], "revisits", "record_id"
    )
    responses = responses.withColumn("original", col("own"))
    return responses.unionByName(resolved.drop("revisits")).drop("original_id")


def get_http_header(name: str) -> Column:
    """Return the value of a record's first HTTP header called ``name``, or null."""
    headers = decode("http_headers", "ISO-8859-1")
    return nullif(
        regexp_extract(headers, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _with_warc_fields(captures: DataFrame) -> DataFrame:
    """Add ``id``, ``type``, ``uri`` and ``warc_date``. An impossible date is a problem."""
    # ARC dates are in UTC. Some omit the seconds, and some include milliseconds.
    iso_date = regexp_replace(
        rpad("date", 14, "0"), "(.{4})" + "(..)" * 5, "$1-$2-$3T$4:$5:$6"
    )
    is_valid_date = iso_date.try_cast("timestamp_ntz").isNotNull()
    record_type = (
        when(col("url").startswith("filedesc:"), "warcinfo")
        .when(F.length("http_headers") > 0, "response")
        .otherwise("resource")
    )
    return captures.withColumns(
        {
            "id": _uuid5_record_id(concat_ws("#", "archive", "offset")),
            "type": record_type,
            "uri": regexp_replace(coalesce("url", lit("about:blank")), r"\s", "%20"),
            "warc_date": concat(iso_date, lit("Z")),
            "problem": coalesce("problem", when(~is_valid_date, "impossible date")),
        }
    )


def _build_warc_record() -> Column:
    original = col("original")
    record_type = col("type")
    is_revisit = original["id"] != col("id")
    is_capture = record_type != "warcinfo"
    media_type = when(
        record_type == "response", "application/http; msgtype=response"
    ).otherwise(nullif(regexp_replace("content_type", r"\s", " "), lit("")))

    def serialize_record(block: Column) -> Column:
        headers = {
            "WARC-Type": when(is_revisit, "revisit").otherwise(record_type),
            "WARC-Record-ID": col("id"),
            "WARC-Date": col("warc_date"),
            "WARC-Target-URI": when(is_capture, col("uri")),
            "WARC-IP-Address": when(is_capture, nullif("ip_address", lit("0.0.0.0"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, original["id"]),
            "WARC-Refers-To-Target-URI": when(is_revisit, original["uri"]),
            "WARC-Refers-To-Date": when(is_revisit, original["warc_date"]),
            "WARC-Payload-Digest": when(is_capture, _warc_sha1_digest(col("payload"))),
            "WARC-Block-Digest": _warc_sha1_digest(block),
            "Content-Type": media_type,
            "Content-Length": F.length(block),
        }
        return concat(_build_header_block(headers), block, lit(b"\r\n\r\n"))

    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return let(concat("http_headers", body), serialize_record)


def _build_header_block(headers: Mapping[str, Column]) -> Column:
    """Build the version line, one line per non-null header, and the terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast("binary")


def _warc_sha1_digest(data: Column) -> Column:
    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hex digits (40 bits) convert to exactly eight base32 digits.
        groups = [conv(substring(hex_digest, 1 + 10 * k, 10), 16, 32) for k in range(4)]
        joined = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(joined, _SPARK_BASE32, _WARC_BASE32)

    return concat(lit("sha1:"), let(sha1(data), hex_to_base32))


def _uuid5_record_id(name: Column) -> Column:
    """Return the version 5 UUID of a URL, formatted as a WARC record id."""

    def format_urn(hex_digest: Column) -> Column:
        def substr(start: int, length: int) -> Column:
            return substring(hex_digest, start, length)

        variant = translate(substr(17, 1), "0123456789abcdef", "89ab" * 4)
        fields = [
            substr(1, 8),
            substr(9, 4),
            substr(14, 3),
            variant,
            substr(18, 3),
            substr(21, 12),
        ]
        return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *fields)

    return let(
        sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))), format_urn
    )
