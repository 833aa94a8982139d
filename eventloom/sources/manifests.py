"""Sample manifests: JSON documents of the form ``{sample set: {dataset: [path, ...]}}``.

A manifest may be split across multiple rows of ``manifest_id`` and ``body``, ordered by ID.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    posexplode_outer,
    struct,
    when,
)

from eventloom.errors import UnknownSampleSet
from eventloom.operators.running import row_index, with_running_aggregates
from eventloom.runtime import MeasuredFrame, checkpoint, checkpoint_with_metrics
from eventloom.sources.files import get_input_files_df


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON manifest, or a directory of manifests whose file names define their order."""
    raw_df = spark.read.text(path, wholetext=True)
    bodies_df = raw_df.select(
        col("_metadata.file_path").alias("_uri"), col("value").alias("body")
    )
    # Spark returns no row for a zero-byte file, but it must still be reported as malformed.
    all_files_df = get_input_files_df(raw_df).join(bodies_df, "_uri", "left")
    return all_files_df.select(col("location").alias("manifest_id"), "body")


def _parse_sample_sets() -> Column:
    """Parse ``body`` into nested maps, or null unless it is exactly one well-formed JSON object."""
    # from_json ignores anything after the first value, so wrap the body in an array to detect it.
    parsed_array = from_json(
        concat(lit("["), "body", lit(",null]")),
        "array<map<string,map<string,array<string>>>>",
        {"allowSingleQuotes": "false"},
    )
    return when(array_size(parsed_array) == 2, get(parsed_array, 0))


def find_malformed_manifests(manifests: DataFrame) -> DataFrame:
    """Return the IDs of manifests that are skipped because they are not well-formed objects."""
    return manifests.filter(_parse_sample_sets().isNull()).select("manifest_id")


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Explode manifests into one row per listed path, with its list index as ``place``.

    An empty list produces one row with null ``place`` and ``path``. An empty sample set produces
    one where ``dataset`` is also null.
    """
    return (
        manifests.select(
            "manifest_id", explode(_parse_sample_sets()).alias("sample_set", "datasets")
        )
        .select(
            "manifest_id",
            "sample_set",
            explode_outer("datasets").alias("dataset", "paths"),
        )
        .select("*", posexplode_outer("paths").alias("place", "path"))
        .drop("paths")
    )


@dataclass(frozen=True)
class SampleSet:
    """A sample set resolved against the file catalog.

    ``listing`` has one row per ``dataset`` and ``path``, with its first occurrence (``mention``)
    and its ``file_id``, which is null if the path is not in the catalog.
    """

    name: str
    listing: MeasuredFrame

    @property
    def files(self) -> DataFrame:
        """Each dataset's files that are in the catalog."""
        return self.listing.frame.filter(col("file_id").isNotNull())

    @property
    def unknown_paths(self) -> DataFrame:
        """Each dataset's paths that are missing from the catalog."""
        is_unknown = col("file_id").isNull() & col("path").isNotNull()
        return self.listing.frame.filter(is_unknown).select("dataset", "path")

    @cached_property
    def numbered_files(self) -> DataFrame:
        """Paths found in the catalog, with their zero-based ``file_pos`` within each dataset."""
        paths_df = self.files.select("dataset", "path", "mention").distinct()
        indexed_df = with_running_aggregates(
            paths_df, ["dataset"], ["mention"], {"file_pos": row_index()}
        )
        return indexed_df.withColumn("file_pos", col("file_pos").cast("int"))


def resolve_sample_set(
    manifests: DataFrame, catalog: DataFrame, name: str
) -> SampleSet:
    """Resolve a sample set's files, deduplicating each dataset's paths by first occurrence."""
    first_occurrences_df = (
        explode_manifest_entries(manifests)
        .filter(col("sample_set") == name)
        .groupBy("dataset", "path")
        .agg(F.min(struct("manifest_id", "place")).alias("mention"))
    )
    listing = checkpoint_with_metrics(
        first_occurrences_df.join(catalog.select("path", "file_id"), "path", "left")
    )
    if not listing.rows:
        raise UnknownSampleSet(f"no manifest names the sample set '{name}'")
    return SampleSet(name, listing)


def audit_manifests(
    manifests: DataFrame, catalog: DataFrame, events: DataFrame
) -> DataFrame:
    """Count listed, unknown, shared, empty and miscounted files per sample set and dataset."""
    entries_df = checkpoint(
        explode_manifest_entries(manifests)
        .filter(col("dataset").isNotNull())
        .groupBy("sample_set", "dataset", "path")
        .agg(count("place").alias("mentions"))
    )
    dataset_counts_df = entries_df.groupBy("sample_set", "path").agg(
        count("*").alias("owners")
    )
    event_counts_df = events.groupBy("file_id").agg(count("*").alias("rows"))
    row_count = col("rows")
    file_stats_df = (
        catalog.join(event_counts_df, "file_id", "left")
        .fillna({"rows": 0})
        .groupBy("path")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum("declared_entries").alias("declared_entries"),
        )
    )

    in_catalog = row_count.isNotNull()
    return (
        entries_df.join(dataset_counts_df, ["sample_set", "path"], "left")
        .join(file_stats_df, "path", "left")
        .groupBy("sample_set", "dataset")
        .agg(
            F.sum("mentions").alias("n_listed"),
            count_if(in_catalog).alias("n_files"),
            count_if(col("path").isNotNull() & ~in_catalog).alias("n_unknown"),
            count_if(in_catalog & (col("owners") > 1)).alias("n_shared"),
            count_if(row_count == 0).alias("n_empty"),
            count_if(col("declared_entries") != row_count).alias("n_miscounted"),
            coalesce(F.sum(row_count), lit(0)).alias("n_events"),
        )
    )
