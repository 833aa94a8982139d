"""Queries that run each operator with default settings on a data directory's standard tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    arrays_zip,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    substring,
    transform,
)

from eventloom.llm.exact_dedup import StreamingDedup, read_documents
from eventloom.llm.expressions import sanitise_text
from eventloom.llm.host_quality import evaluate_documents
from eventloom.llm.html_extraction import extract_main_text
from eventloom.llm.jaccard_join import jaccard_components
from eventloom.llm.line_dedup import remove_repeated_lines
from eventloom.llm.packing import (
    ID_BYTES,
    assemble_sequences,
    tokenise_and_split_documents,
    fits_short_ids,
    assign_pieces_to_sequences,
)
from eventloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from eventloom.llm.sentence_pieces import encode_documents
from eventloom.runtime import new_work_dir
from eventloom.sources.tables import read_table, get_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, marking documents that pass the rules and host check as ``kept``."""
    base_rules = lit(["too_short", "repetitive"])
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming deduplication from empty state and report the document kept in each group."""
    job = StreamingDedup(spark, new_work_dir(spark, "exact-dedup"))
    schema = read_table(spark, data_dir, "documents").select("doc_id", "text").schema
    job.catch_up(read_documents(spark, get_table_path(data_dir, "documents"), schema))
    return job.read().withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the padded training sequences, then read back each piece's position and checksum.

    ``output_dir`` must not exist yet. It defaults to a new directory in the shared scratch space.
    """
    spark = documents.sparkSession
    output_dir = output_dir or new_work_dir(spark, "sequences")
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE)
    short_ids = fits_short_ids(tokenizer_path)
    assigned_pieces = assign_pieces_to_sequences(
        tokenise_and_split_documents(documents, tokenizer_path, short_ids=short_ids)
    )
    metadata_cols = ["doc_id", "start", "doc_tokens", "offset"]
    sequences = assemble_sequences(
        assigned_pieces, carry=metadata_cols, short_ids=short_ids
    )
    sequences.write.parquet(output_dir, compression="zstd")

    saved_sequences = spark.read.schema(sequences.schema).parquet(output_dir)
    piece_metadata = arrays_zip(col("piece_lengths").alias("length"), *metadata_cols)
    token_bytes = substring(
        "ids", ID_BYTES * col("offset") + 1, ID_BYTES * col("length")
    )
    checksum = crc32(token_bytes).alias("ids_crc32")
    return saved_sequences.select("sequence_id", "ids", inline(piece_metadata)).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    n_chars = length(sanitise_text("text")).cast("long")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", n_chars.alias("was")
    )
    return remove_repeated_lines(documents).select(
        "doc_id",
        "text",
        n_chars.alias("n_chars"),
        (col("was") - n_chars).alias("removed_chars"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_documents(documents, get_tokenizer_path(PIECE_MODEL_FILE))
    return encoded.withColumn("n_ids", size("ids").cast("long"))
