"""Sources that read a sample set's events from files or from an existing table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, xxhash64

from eventloom.errors import InputError
from eventloom.functions.values import column
from eventloom.operators.chunking import ReadOrder
from eventloom.operators.columns import (
    fail_where,
    require_distinct_names,
    unsigned_to_signed,
)
from eventloom.runtime import collect_bounded, create_local_dataframe
from eventloom.sources.files import (
    scan_files,
    get_input_file_uris,
    with_source_position,
)
from eventloom.sources.filesystem import Location
from eventloom.sources.manifests import SampleSet

# Spark plans a scan from a file list held on the driver. At 1 GB per file, this limit allows 2 PB.
MAX_FILES_PER_SCAN = 2_000_000


class EventSource(Protocol):
    """Reads a sample set's events, labelled with the manifest's dataset names.

    ``catalog`` has the ``file_id`` and ``path`` of every known file, and ``order`` defines the
    event ordering. Events from a file listed under two datasets are returned once for each.
    """

    catalog: DataFrame
    order: ClassVar[ReadOrder]

    def read(self, sample_set: SampleSet, only: DataFrame | None = None) -> DataFrame:
        """Read the set's files, optionally limited to those matching ``only`` on ``order.file_key``.

        Columns prefixed with ``_`` are used by ``order`` and should not be persisted.
        """


@dataclass(frozen=True)
class TableSource:
    """Reads events from one table, where ``file_id`` and ``entry`` identify each event's origin."""

    catalog: DataFrame
    events: DataFrame
    order: ClassVar[ReadOrder] = ReadOrder(
        ("_manifest_id", "_place", "file_id"), "entry"
    )

    def read(self, sample_set: SampleSet, only: DataFrame | None = None) -> DataFrame:
        """Join the events to the set's file list, which is broadcast if it is small."""
        order_columns = (
            col("mention")[name].alias(f"_{name}") for name in ("manifest_id", "place")
        )
        files = _filter_files(
            sample_set.files.select("file_id", "dataset", *order_columns),
            only,
            self.order,
        )
        return self.events.drop("dataset").join(
            sample_set.listing.join_side(files), "file_id"
        )


def build_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build a catalog of all files under ``root``, for sites that do not maintain their own."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    path = substr("path", lit(len(Location(spark, root).qualified()) + 2))
    return files.select(xxhash64(path).alias("file_id"), path.alias("path"))


@dataclass(frozen=True)
class FileSource:
    """Reads files at their catalog paths under ``root``, in any format that Spark supports.

    File schemas are merged by column name unless an explicit ``schema`` is given.
    """

    catalog: DataFrame
    root: str
    file_format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] | None = None
    order: ClassVar[ReadOrder] = ReadOrder(("file_pos",), "row_pos", gapless=True)

    def read(self, sample_set: SampleSet, only: DataFrame | None = None) -> DataFrame:
        """Scan only the listed files, adding ``dataset``, ``file_pos`` and ``row_pos``."""
        spark = self.catalog.sparkSession
        root = Location(spark, self.root).qualified()
        files = _filter_files(sample_set.numbered_files, only, self.order)
        path_rows = collect_bounded(files.select("path"), MAX_FILES_PER_SCAN, "files")
        locations = {row.path: f"{root}/{row.path}" for row in path_rows}
        if not locations:
            return create_local_dataframe(
                spark, [], "dataset string, file_pos int, row_pos bigint"
            )

        scan = scan_files(
            spark, locations.values(), self.schema, self.file_format, self.options
        )
        metadata_columns = ["dataset", "file_pos", "row_pos"]
        require_distinct_names([*metadata_columns, *scan.columns])
        files = files.join(_resolve_uris(scan, locations), "path")
        file_metadata = sample_set.listing.join_side(
            files.select("_uri", "dataset", "file_pos")
        )
        labelled = with_source_position(scan, self.file_format).join(
            file_metadata, "_uri", "left"
        )
        error_message = concat(lit("read a file that is not listed: "), "_uri")
        validated = fail_where(labelled, col("dataset").isNull(), error_message)
        return unsigned_to_signed(
            validated.select(*metadata_columns, *map(column, scan.columns))
        )


def _filter_files(
    files: DataFrame, only: DataFrame | None, order: ReadOrder
) -> DataFrame:
    return files if only is None else files.join(only, order.file_key, "left_semi")


def _resolve_uris(scan: DataFrame, locations: Mapping[str, str]) -> DataFrame:
    """Map each path to its ``_uri``, raising if Spark silently skipped a file due to its name."""
    input_uris = get_input_file_uris(scan)
    if skipped := [
        path for path, location in locations.items() if location not in input_uris
    ]:
        raise InputError(
            f"{len(skipped)} listed files cannot be scanned, such as '{skipped[0]}'"
        )
    rows = ((path, input_uris[location]) for path, location in locations.items())
    return create_local_dataframe(scan.sparkSession, rows, "path string, _uri string")
