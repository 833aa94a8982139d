"""Plans that run processors on the stores and merge per-chunk results from earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    char_length,
    coalesce,
    col,
    count,
    inline,
    lit,
    transform,
)

from eventloom.functions.values import make_struct
from eventloom.functions.vectors import checksum
from eventloom.jobs.analyse import (
    analyse,
    analyse_chunks,
    analyse_events,
    analyse_resumably,
)
from eventloom.jobs.derive import derive_fragments
from eventloom.operators import accumulators, chunks, columns, processors
from eventloom.operators.catalog import with_process
from eventloom.operators.histograms import cumulative_sum, regroup_histogram
from eventloom.operators.objects import objects_to_rows
from eventloom.plans.processors import (
    LOG_AND_RANK,
    HardJetSummary,
    JetMassSpectrum,
    MissingMomentumSpectrum,
    SelectionOverview,
    object_histograms,
)
from eventloom.runtime import checkpoint, new_work_dir
from eventloom.schema import JET_PT
from eventloom.sources.ledger import union_by_name
from eventloom.sources.results import save_reports, save_result
from eventloom.sources.tables import read_table, read_tables, get_table_path
from eventloom.sources.vector_stores import FragmentStore, LongStore


def _open_long_store(spark: SparkSession, data_dir: str) -> LongStore:
    return LongStore(spark, get_table_path(data_dir, "column_records"))


def analyse_column_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main analysis job and return each dataset's jet mass histogram.

    Reassembles each chunk's 64 columns, processes the chunk with corrections, then merges and
    saves the results.
    """
    return analyse(
        _open_long_store(spark, data_dir),
        JetMassSpectrum(),
        new_work_dir(spark, "analyse_column_store"),
        corrections=read_table(spark, data_dir, "corrections"),
    )


def analyse_named_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a processor that produces two tables and two objects; save each and union their rows."""
    output_dir = new_work_dir(spark, "analyse_named_results")
    results = analyse_chunks(
        _open_long_store(spark, data_dir), SelectionOverview(), output_dir
    )
    result_tables = {
        "cutflow": results["cutflow"].toDF("dataset", "item", "n", "value"),
        "momentum": results["momentum"].toDF("dataset", "item", "n", "value"),
        "runs": objects_to_rows(
            results["runs"], lambda runs: {"item": list(runs)}, "item bigint"
        ),
        "hardest": objects_to_rows(
            results["hardest"],
            lambda top_k: {
                "item": range(1, len(top_k.values) + 1),
                "value": top_k.values,
            },
            "item bigint, value double",
        ),
    }
    return union_by_name(
        table.select(lit(name).alias("result_name"), "*")
        for name, table in result_tables.items()
    )


def resume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram the missing momentum in two runs: stop halfway, then resume to completion."""
    store = _open_long_store(spark, data_dir)
    output_dir = new_work_dir(spark, "resume_analysis")
    analyse_resumably(
        store, MissingMomentumSpectrum(), output_dir, instalments=2, stop_after=1
    )
    return analyse_resumably(
        store, MissingMomentumSpectrum(), output_dir, instalments=1
    )


def process_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmerged per-chunk summaries of hard jets and save a report of rejected chunks."""
    processor = HardJetSummary()
    assembled_chunks = _open_long_store(spark, data_dir).chunks(processor.columns)
    outcomes = checkpoint(processors.chunk_outcomes(assembled_chunks, processor))
    processed, rejected = chunks.split_on_problem(outcomes)
    save_reports(new_work_dir(spark, "process_chunks"), rejected_chunks=rejected)
    return processors.partial_results(processed)


def run_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a NumPy processor directly on the event table and merge its partial results."""
    events = read_table(spark, data_dir, "collisions")
    return processors.run_on_events(events, MissingMomentumSpectrum())


def map_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each event's log momentum and within-chunk rank using a chunk-level function."""
    pt_chunks = FragmentStore(
        spark, get_table_path(data_dir, "chunk_fragments")
    ).chunks([JET_PT])
    return chunks.expand_chunks(LOG_AND_RANK.vectors(pt_chunks))


def append_mapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two NumPy-derived columns to a copy of the fragment store and read them back.

    Returns the events with the highest jet pT in each chunk, according to the stored rank.
    """
    source_store = FragmentStore(spark, get_table_path(data_dir, "chunk_fragments"))
    store = source_store.copy_to(new_work_dir(spark, "append_mapped_columns"))
    derive_fragments(store, LOG_AND_RANK)
    events = chunks.expand_chunks(store.chunks([JET_PT, "log_pt", "pt_rank"]))
    return events.filter(col("pt_rank") == 1).drop("pt_rank")


def run_processors_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill three processors' histograms in one scan of the events, and save each as a table."""
    output_dir = new_work_dir(spark, "run_processors_together")
    results = analyse_events(
        read_table(spark, data_dir, "collisions"), object_histograms(), output_dir
    )
    return union_by_name(
        table.select(lit(name).alias("result_name"), "*")
        for name, table in results.items()
    )


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and save the per-chunk histograms, deduplicating retried and redelivered chunks."""
    attempts = read_table(spark, data_dir, "partial_results")
    return save_result(
        new_work_dir(spark, "merge_partials"),
        "histograms",
        accumulators.merge_cells(accumulators.get_latest_attempt_cells(attempts)),
        failed_chunks=accumulators.find_failed_chunks(attempts),
    )


def merge_accumulators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accumulators per dataset by summing cutflow counters and unioning run sets."""
    merge_rules = {
        "cutflow": accumulators.counter_accumulator("cut", "n"),
        "runs": accumulators.members(),
    }
    latest_attempts = accumulators.get_latest_successful_attempts(
        read_table(spark, data_dir, "partial_results"), merge_rules
    )
    return accumulators.merge_accumulators(latest_attempts, merge_rules)


def regroup_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-process mass histograms by summing over a momentum slice and rebinning by four."""
    attempts, catalog = read_tables(
        spark, data_dir, "partial_results", "dataset_catalog"
    )
    cells = accumulators.get_latest_attempt_cells(attempts).filter(
        (col("hist") == "mass_pt")
        & col("ybin").between(2, 7)
        & col("xbin").between(0, 21)
    )
    coarse_axes = {"bin": ceil(col("xbin") / 4).cast("int")}
    regrouped = regroup_histogram(
        with_process(cells, catalog), ["process"], coarse_axes, accumulators.CELL_SUMS
    )
    reverse_cumsum = cumulative_sum("sumw", "bin", ["process"], from_top=True)
    return regrouped.withColumn("sumw_from_here", reverse_cumsum)


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and save the per-chunk results, and return each payload leaf's size and checksum."""
    nested = read_table(spark, data_dir, "partial_results")
    flat = save_result(
        new_work_dir(spark, "flatten_nested"), "flat", columns.flatten_nested(nested)
    )
    leaf_summaries = []
    for position, (name, dtype) in enumerate(flat.dtypes):
        if name.startswith("payload_"):
            numeric_values = col(name)
            if dtype == "array<string>":
                numeric_values = transform(name, lambda text: char_length(text))
            metrics = {
                "n_values": array_size(name),
                "checksum": checksum(numeric_values),
            }
            leaf_summaries.append(
                make_struct(leaf=lit(name), leaf_pos=lit(position), **metrics)
            )
    return (
        flat.select("result_id", inline(array(*leaf_summaries)))
        .groupBy("result_id", "leaf", "leaf_pos")
        .agg(
            count("*").alias("n_rows"),
            F.max("n_values").alias("n_values"),
            coalesce(F.max("checksum"), lit(0.0)).alias("checksum"),
        )
    )
