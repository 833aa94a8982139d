"""Helpers for reading files by exact path and tracking each row's source file."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from eventloom.operators.running import row_index, with_running_aggregates
from eventloom.runtime import checkpoint, create_local_dataframe
from eventloom.session import default_settings

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def literal_pattern(path: str) -> str:
    """Escape glob characters so the pattern matches only this path."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def scan_files(
    spark: SparkSession,
    paths: Iterable[str],
    schema: str | None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read paths without glob expansion. If ``schema`` is None, merge the file schemas by name."""
    # By default, Spark launches one listing task per path once there are more than 32 paths.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }
    escaped_paths = list(map(literal_pattern, paths))
    reader = spark.read.options(mergeSchema=schema is None).options(**(options or {}))
    with default_settings(spark, listing_conf):
        return reader.load(escaped_paths, file_format, schema)


def with_source_position(df: DataFrame, file_format: str) -> DataFrame:
    """Add each row's source file as ``_uri`` and its zero-based index in that file as ``row_pos``.

    Only Parquet provides row index metadata. Other formats are indexed in read order, which
    requires a shuffle and a checkpoint.
    """
    metadata = col("_metadata")
    if file_format == "parquet":
        return df.withColumns(
            {"_uri": metadata["file_path"], "row_pos": metadata["row_index"]}
        )
    order_cols = {
        "_split": metadata["file_block_start"],
        "_read": monotonically_increasing_id(),
    }
    checkpointed_df = checkpoint(
        df.withColumns({"_uri": metadata["file_path"], **order_cols})
    )
    return with_running_aggregates(
        checkpointed_df, ["_uri"], list(order_cols), {"row_pos": row_index()}
    ).drop(*order_cols)


def get_input_file_uris(df: DataFrame) -> dict[str, str]:
    """Map each input file's URL-decoded location to its ``_metadata.file_path``."""
    uris = (re.sub(r"^(\w+):///", r"\1:/", uri) for uri in df.inputFiles())
    return {unquote(uri): uri for uri in uris}


def get_input_files_df(df: DataFrame) -> DataFrame:
    """Return the ``get_input_file_uris`` mapping as a DataFrame of ``location`` and ``_uri``."""
    rows = get_input_file_uris(df).items()
    return create_local_dataframe(df.sparkSession, rows, "location string, _uri string")
