"""Streaming exact deduplication of documents, with no time limit between duplicates.

Spark's keyed state, stored on disk in RocksDB with no watermark, holds the id and file location of
the first document seen for each digest. The texts stay in their source files. When a digest recurs,
both texts are fetched and compared byte for byte, so a hash collision never merges distinct texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    length,
    lit,
    replace,
    sha2,
)
from pyspark.sql.types import StructType

from eventloom.errors import InputError
from eventloom.functions.values import ColumnOrName, make_struct
from eventloom.llm.expressions import WHITE_SPACE, sanitise_text
from eventloom.llm.groups import join_groups_with_salting
from eventloom.runtime import (
    checkpoint,
    collect_bounded,
    create_local_dataframe,
    checkpoint_with_metrics,
)
from eventloom.sources.files import literal_pattern, scan_files
from eventloom.sources.filesystem import Location
from eventloom.sources.ledger import Ledger, Snapshot
from eventloom.streaming.base import STATE_ON_DISK, StreamJob, Tables

BYTES_PER_BATCH = 1 << 40
# Spark plans a scan from a list of paths, so the paths a batch rereads are collected to the driver.
MAX_FILES_REOPENED = 2_000_000

_DOCUMENT_TYPE = (
    "struct<arrived_at: timestamp, doc_id: bigint, "
    "locator: struct<file: string, row: bigint>, n_chars: int>"
)
_OCCURRENCE_SCHEMA = f"digest string, document {_DOCUMENT_TYPE}, first {_DOCUMENT_TYPE}"


def normalise_text(text: ColumnOrName) -> Column:
    """Normalise text for comparison by removing all whitespace and treating null as empty."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, sanitise_text(text)
    )


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex. This is the default digest function."""
    return sha2(content, 256)


def read_documents(
    spark: SparkSession,
    path: str,
    schema: str | StructType = "doc_id bigint, text string",
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files at ``path``. Files must not be moved or modified.

    Large batches are cheaper, because each batch rereads the earlier files whose texts it repeats.
    """
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    pattern = literal_pattern(path)
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        directory, separator, file_name = pattern.rpartition("/")
        pattern = f"{directory}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


class StreamingDedup(StreamJob):
    """Assigns a stream of ``doc_id`` and ``text`` rows to duplicate groups by ``normalise_text``.

    Null, empty and blank texts form one group. Every row counts as a separate document, even if its
    id is null or the row is repeated. Texts may have any length, and other columns are ignored.
    """

    output_mode = "update"
    settings = STATE_ON_DISK

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        super().__init__(Ledger(spark, root))
        self._digest = digest

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union the incoming documents with the updated first-document state of their digests."""
        document = make_struct(
            arrived_at=current_timestamp(),
            doc_id=col("doc_id").cast("long"),
            locator=_build_row_locator(stream_df),
            n_chars=length(sanitise_text("text")),
        )
        digest = self._digest(normalise_text("text"))
        # Both branches of the union reuse this shuffle, so each text is read and hashed only once.
        incoming_df = stream_df.select(
            digest.alias("digest"), document.alias("document")
        )
        incoming_df = incoming_df.repartition("document")
        first_seen_df = incoming_df.groupBy("digest").agg(
            F.min("document").alias("first")
        )
        return incoming_df.unionByName(first_seen_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, state: Snapshot) -> Tables:
        """Verify digest matches against the full texts and record each document's group."""
        batch_df = checkpoint(batch_df)
        duplicate_digests_df = (
            batch_df.groupBy("digest")
            .agg(
                F.min("first").alias("first"),
                F.max("document").alias("last"),
                count("document").alias("arrivals"),
            )
            .filter(col("first") != col("last"))
            .drop("last")
        )
        incoming_df = batch_df.filter(col("document").isNotNull()).drop("first")
        incoming_df = join_groups_with_salting(
            incoming_df, duplicate_digests_df, ["digest"], "arrivals", "document"
        )

        tables = {}
        first_document = coalesce("first", "document")
        collisions = checkpoint_with_metrics(
            _find_hash_collisions(incoming_df.filter(col("document") != col("first")))
        )
        if collisions.rows:
            content_groups = checkpoint_with_metrics(
                self._classes_by_content(collisions.frame, state)
            )
            incoming_df = incoming_df.join(
                content_groups.join_side(), "document", "left"
            )
            first_document = coalesce("first_equal", first_document)
            tables["collisions"] = self.ledger.append(
                state, collisions.frame, "collisions"
            )
        occurrences_df = incoming_df.select(
            "digest", "document", first_document.alias("first")
        )
        return {
            **tables,
            "sightings": self.ledger.append(state, occurrences_df, "sightings"),
        }

    def sightings(self) -> DataFrame:
        """Return every processed document with its group's ``first``, which never changes."""
        state = self.ledger.snapshot()
        if not state.parts("sightings"):
            return create_local_dataframe(self.ledger.spark, [], _OCCURRENCE_SCHEMA)
        return self.ledger.read("sightings", state)

    def read(self) -> DataFrame:
        """Return one deduplication result per processed document.

        Each group keeps the text with the most code points. Ties are broken by smallest id (nulls
        last), then by file path and row index. ``first_id`` is the stable id of the group.
        """
        occurrences_df = self.sightings()
        document = col("document")
        sort_key = make_struct(
            shortness=-document["n_chars"],
            no_id=document["doc_id"].isNull(),
            doc_id=document["doc_id"],
            locator=document["locator"],
        )
        duplicate_groups_df = (
            occurrences_df.groupBy("first")
            .agg(F.min(sort_key).alias("keeper"), count("*").alias("members"))
            .filter(col("members") > 1)
        )
        canonical = coalesce("keeper", sort_key)
        return join_groups_with_salting(
            occurrences_df, duplicate_groups_df, ["first"], "members", "document"
        ).select(
            document["doc_id"].alias("doc_id"),
            canonical["doc_id"].alias("keep_id"),
            coalesce("members", lit(1)).alias("group_size"),
            (canonical["locator"] == document["locator"]).alias("kept"),
            "digest",
            col("first")["doc_id"].alias("first_id"),
        )

    def _classes_by_content(
        self, collisions_df: DataFrame, state: Snapshot
    ) -> DataFrame:
        """Group colliding documents by text, including earlier collisions on the same digests."""
        if state.parts("collisions"):
            previous_df = Ledger(collisions_df.sparkSession, self.ledger.root).read(
                "collisions", state
            )
            digests_df = collisions_df.select("digest").distinct()
            collisions_df = collisions_df.unionByName(
                previous_df.join(digests_df, "digest", "left_semi")
            )
        texts_df = _with_normalised_text(collisions_df)
        groups_df = texts_df.groupBy("content").agg(
            F.min("document").alias("first_equal"), count("*").alias("members")
        )
        joined_df = join_groups_with_salting(
            texts_df, groups_df, ["content"], "members", "document"
        )
        return joined_df.select("document", "first_equal")


def _find_hash_collisions(matches_df: DataFrame) -> DataFrame:
    """Return the matches whose text differs from that of the first document with their digest."""
    first_seen_df = matches_df.withColumn("document", col("first")).distinct()
    texts_df = _with_normalised_text(matches_df.unionByName(first_seen_df))
    is_first = col("document") == col("first")
    reference_df = texts_df.filter(is_first).select(
        "digest", "arrivals", col("content").alias("known")
    )
    candidates_df = texts_df.filter(~is_first).select("digest", "document", "content")
    joined_df = join_groups_with_salting(
        candidates_df, reference_df, ["digest"], "arrivals", "document"
    )
    return joined_df.filter(col("content") != col("known")).select("digest", "document")


def _with_normalised_text(df: DataFrame) -> DataFrame:
    """Add each ``document``'s normalised text as ``content``, scanning only the files needed."""
    requested = checkpoint_with_metrics(
        df.withColumn("locator", col("document")["locator"])
    )
    if not requested.rows:
        return requested.frame.withColumn("content", lit(""))
    files_df = requested.frame.select("locator.file").distinct()
    paths = [
        unquote(row.file)
        for row in collect_bounded(files_df, MAX_FILES_REOPENED, "files")
    ]
    source_df = scan_files(df.sparkSession, paths, "text string")
    matched_df = source_df.select(
        _build_row_locator(source_df).alias("locator"), "text"
    ).join(requested.join_side(), "locator")
    fetched = checkpoint_with_metrics(
        matched_df.withColumn("content", normalise_text("text")).drop("text")
    )
    if fetched.rows != requested.rows:
        raise InputError("a file of documents changed after it was read")
    return fetched.frame


def _build_row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    return make_struct(file=metadata["file_path"], row=metadata["row_index"])
