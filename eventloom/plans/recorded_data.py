"""Bookkeeping plans for recorded data: deduplication, luminosity certification and triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventloom.functions.axes import RegularAxis
from eventloom.functions.values import is_finite
from eventloom.operators import bookkeeping, triggers
from eventloom.operators.catalog import filter_by_kind, filter_recorded_events
from eventloom.runtime import new_work_dir
from eventloom.schema import COLLISION_ID, JET_PT, MET, SOURCE_KEY
from eventloom.sources.results import save_result
from eventloom.sources.tables import read_table, read_tables
from eventloom.stats.counting import efficiency
from eventloom.stats.cumulative import compute_ks_distance
from eventloom.stats.sampling import estimate_dataset_overlap


def _read_recorded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_recorded_events(
        *read_tables(spark, data_dir, "collisions", "dataset_catalog")
    )


def drop_repeated_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated collisions with all columns, and return each one's source row count."""
    events, catalog = read_tables(spark, data_dir, "collisions", "dataset_catalog")
    deduplicated = bookkeeping.drop_repeated_collisions(events, catalog)
    saved_events = save_result(
        new_work_dir(spark, "drop_repeated_collisions"), "events", deduplicated
    )
    return saved_events.select(*SOURCE_KEY, "dataset", "n_copies")


def apply_lumi_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recorded events in certified lumi sections; compare with the upstream quality flag."""
    events = _read_recorded_events(spark, data_dir)
    certified = bookkeeping.filter_certified_events(
        events, read_table(spark, data_dir, "certified_lumis")
    )
    saved_events = save_result(
        new_work_dir(spark, "apply_lumi_mask"), "events", certified
    )
    return bookkeeping.compare_with_quality_flag(events, saved_events)


def processed_lumi_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded dataset's lumi section ranges, which determine its luminosity."""
    return bookkeeping.covered_lumi_ranges(_read_recorded_events(spark, data_dir))


def approx_dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct collision counts and overlap for each pair of recorded datasets."""
    return estimate_dataset_overlap(
        _read_recorded_events(spark, data_dir), COLLISION_ID
    )


def compare_run_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's KS distance from the overall MET distribution to detect anomalous runs."""
    events = _read_recorded_events(spark, data_dir).filter(col("runnum").isNotNull())
    return compute_ks_distance(events, MET, ["runnum"])


def trigger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each trigger was active, fired, and fired exclusively, per dataset."""
    return triggers.trigger_counts(
        *read_tables(spark, data_dir, "collisions", "trigger_menu")
    )


def trigger_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure jet trigger efficiency per pT bin on events passing the reference muon trigger."""
    events, catalog, menu = read_tables(
        spark, data_dir, "collisions", "dataset_catalog", "trigger_menu"
    )
    flags = {"muon_fired": ["muon_pt50"], "jet_fired": ["widejet_pt500"]}
    flagged_events = triggers.with_trigger_flags(
        filter_by_kind(events, catalog), menu, flags
    )
    unbiased_events = flagged_events.filter(col("muon_fired") & is_finite(JET_PT))
    axes = {"kind": col("kind"), "bin": RegularAxis(20, 300, 800).index(JET_PT)}
    return efficiency(unbiased_events, col("jet_fired"), axes)
