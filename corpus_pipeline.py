"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the
shared work directory and read back, so losing an executor only recomputes the current stage. Every
stage but the last preserves its input columns and keeps ``n_chars`` in sync with ``text``.

Null and empty texts fail the quality rules. Later stages pass them through, and packing encodes
them as just the end token ID. Rows with the same ID and text are deduplicated as near duplicates.
Nulls in other columns, long texts and extra columns of any name pass through, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from eventloom.llm.host_quality import evaluate_documents
from eventloom.llm.jaccard_join import deduplicate_by_component
from eventloom.llm.line_dedup import remove_repeated_lines
from eventloom.llm.queries import packing_layout
from eventloom.llm.secret_scan import redact_secrets
from eventloom.runtime import new_work_dir
from eventloom.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return (
        evaluate_documents(docs, carry=docs.columns).filter("kept").select("document.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, dropping documents that end up empty."""
    return _update_char_count(remove_repeated_lines(docs, drop_emptied=True))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return deduplicate_by_component(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return _update_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write packed sequences to the work directory and return one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    work_dir = new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))
