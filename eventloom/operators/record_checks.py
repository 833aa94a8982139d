"""Data quality reports for a store in the long layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    get,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from eventloom.functions.values import finite_or_null
from eventloom.functions.vectors import (
    positions_where,
    get_vector_length,
    extract_typed_vector,
)
from eventloom.operators.chunks import LENGTH_MISMATCH, fail_on_problem, problem
from eventloom.operators.records import latest_value, find_duplicate_records
from eventloom.runtime import broadcast_if_small
from eventloom.schema import CHUNK_KEY, RECORD_KEY


def length_aggregates(length: Column) -> list[Column]:
    """Return aggregates for the min/max length and shortest column of a chunk's latest records."""
    shortest = F.min(struct(length.alias("length"), "column_name"))
    return [
        shortest["length"].alias("min_length"),
        F.max(length).alias("max_length"),
        shortest["column_name"].alias("shortest_column"),
    ]


def length_problem() -> Column:
    """Return a problem if the ``length_aggregates`` columns show a length mismatch, else null."""
    has_mismatch = col("min_length") < col("max_length")
    return when(has_mismatch, problem(col("shortest_column"), LENGTH_MISMATCH))


def check_chunk_sizes(records: DataFrame, strict: bool = False) -> DataFrame:
    """List chunks whose latest vectors differ in length from each other or their declared size.

    Vectors are reduced to their lengths before anything is shuffled. With ``strict`` any action on
    the result fails at the first such chunk.
    """
    latest_records = records.groupBy(*RECORD_KEY).agg(
        latest_value(get_vector_length(col("data"))).alias("length"),
        latest_value("data.size").alias("declared"),
    )
    misdeclared = when(~col("length").eqNullSafe(col("declared")), col("column_name"))
    chunk_stats = latest_records.groupBy(*CHUNK_KEY).agg(
        count("*").cast("int").alias("n_columns"),
        *length_aggregates(col("length")),
        count(misdeclared).cast("int").alias("n_misdeclared"),
        F.min(misdeclared).alias("misdeclared"),
    )
    size_problem = when(
        col("n_misdeclared") > 0, problem(col("misdeclared"), "wrong size")
    )
    flagged = chunk_stats.withColumn(
        "problem", coalesce(length_problem(), size_problem)
    )
    if strict:
        flagged = fail_on_problem(flagged)
    return flagged.filter(col("problem").isNotNull()).drop("problem", "misdeclared")


def store_inventory(records: DataFrame) -> DataFrame:
    """Summarize chunk coverage, record and value counts, and dtypes per dataset and column."""
    latest_records = records.groupBy(*RECORD_KEY).agg(
        count("*").alias("n_records"),
        latest_value(get_vector_length(col("data"))).alias("length"),
        latest_value("data.dtype").alias("dtype"),
    )
    column_stats = latest_records.groupBy("dataset", "column_name").agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_chunks"),
        F.sum("length").alias("n_values"),
        array_join(sort_array(collect_set("dtype")), ",").alias("dtypes"),
    )
    chunk_counts = records.groupBy("dataset").agg(
        count_distinct("chunkindex").alias("all_chunks")
    )
    missing_count = (col("all_chunks") - col("n_chunks")).alias("n_chunks_missing")
    return column_stats.join(chunk_counts, "dataset").select(
        "dataset",
        "column_name",
        "n_records",
        "n_chunks",
        missing_count,
        "n_values",
        "dtypes",
    )


def diff_column_versions(records: DataFrame) -> DataFrame:
    """Compare the two latest records of every rewritten column element-wise.

    A retry changes nothing, whereas a recalibration changes many values. Only rewritten columns are
    shuffled, and each task sends at most its two latest records per key.
    """
    duplicate_keys = broadcast_if_small(
        find_duplicate_records(records).select(*RECORD_KEY)
    )
    version_rank = row_number().over(
        Window.partitionBy(*RECORD_KEY).orderBy(desc("record_id"))
    )
    version_pairs = (
        records.join(duplicate_keys, list(RECORD_KEY), "left_semi")
        .withColumn("age", version_rank)
        .filter(col("age") <= 2)
        .groupBy(*RECORD_KEY)
        .agg(
            F.max("record_id").alias("new_record_id"),
            F.min("record_id").alias("old_record_id"),
            latest_value("data").alias("new"),
            min_by("data", "record_id").alias("old"),
        )
    )
    new, old = col("new"), col("old")
    double_vectors = extract_typed_vector(new), extract_typed_vector(old)
    changed_mask = coalesce(
        zip_with(new["ints"], old["ints"], lambda a, b: a != b),
        zip_with(*double_vectors, lambda a, b: a != b),
    )
    abs_diffs = zip_with(
        *double_vectors, lambda a, b: F.abs(finite_or_null(a) - finite_or_null(b))
    )
    return version_pairs.withColumn(
        "changed", positions_where(changed_mask, lambda flag: flag)
    ).select(
        *RECORD_KEY,
        "new_record_id",
        "old_record_id",
        (get_vector_length(new) - get_vector_length(old)).alias("length_change"),
        array_size("changed").alias("n_changed"),
        get("changed", 0).alias("first_changed_pos"),
        array_max(abs_diffs).alias("max_change"),
    )
