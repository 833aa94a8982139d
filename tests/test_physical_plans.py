"""Tests for the physical plan properties needed to scale to much larger inputs."""

import re

import pytest
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from eventloom.operators import chunking
from eventloom.operators.chunks import pack_chunks, validate_chunks
from eventloom.operators.records import pivot_columns
from eventloom.plans import find_plans
from eventloom.plans.processors import ANALYSIS_VECTORS
from eventloom.sources.tables import read_table


class PhysicalPlan:
    def __init__(self, text):
        self.text = text
        self.operators = re.findall(r"^\(\d+\) (\w+)", text, re.MULTILINE)
        self.shuffles = self.operators.count("Exchange")
        self.scans = re.findall(r"ReadSchema: (.*)", text)

    def fields_read(self):
        return {name for scan in self.scans for name in re.findall(r"(\w+):", scan)}


@pytest.fixture
def explain(spark, standard_tables, capsys):
    def get_physical_plan(df_or_name):
        df = df_or_name
        if isinstance(df, str):
            df = find_plans()[df](spark, standard_tables)
        df.explain("formatted")
        return PhysicalPlan(capsys.readouterr().out)

    return get_physical_plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("attach_side_input", 0),
        ("normalise_to_luminosity", 0),
        ("decorrelate_substructure", 0),
        ("opposite_jet_btag", 0),
        ("fill_histogram", 1),
        ("n_minus_one_histograms", 1),
        ("energy_shift_histograms", 1),
        ("weight_shift_histograms", 1),
        ("hardest_events", 1),
        ("pivot_columns", 1),
        ("read_store_as_of", 1),
        ("derive_and_view", 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    explain, name, shuffles
):
    plan = explain(name)
    assert plan.shuffles == shuffles
    assert not re.search(
        "Arrow|Python|Pandas|NestedLoop|Cartesian", " ".join(plan.operators)
    )


def test_unused_columns_and_vectors_are_pruned(explain):
    assert explain("fill_histogram").fields_read() == {
        "dataset",
        "ak8puppijet0_msd",
        "scale1fb",
    }
    assert not explain("expand_struct").fields_read() & {"ints", "floats"}
    assert not explain("derive_and_view").fields_read() & {
        "triggerbits",
        "ak8puppijet0_pt",
    }


def test_filters_are_pushed_down_to_parquet(explain):
    assert re.search(r"PushedFilters: .*In\(column_name", explain("pivot_columns").text)
    assert re.search(
        r"PushedFilters: .*LessThan\(written_at", explain("read_store_as_of").text
    )


@pytest.mark.parametrize("name", ["hardest_events", "diff_column_versions"])
def test_window_group_limit_is_applied_before_shuffle(explain, name):
    operators = explain(name).operators
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_wide_pivot_uses_one_shuffle_and_validation_adds_none(
    spark, standard_tables, explain
):
    records_df = read_table(spark, standard_tables, "column_records")
    valid_df, rejected_df = validate_chunks(pivot_columns(records_df, ANALYSIS_VECTORS))
    assert explain(valid_df).shuffles == 1
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", explain(rejected_df).text)
    assert "data#" not in exchange_input


def test_chunk_assignment_avoids_shuffle_for_large_files(spark, explain):
    events_df = spark.range(300_000).select(
        lit("d").alias("dataset"), lit(0).alias("file_id"), col("id").alias("entry")
    )
    chunked_df = chunking.assign_chunks(
        events_df, order=chunking.ReadOrder(gapless=True)
    )
    assert explain(chunked_df).shuffles == 0


def test_chunk_assignment_spreads_single_large_file_across_partitions(spark):
    events_df = spark.range(400_000).select(
        lit("d").alias("dataset"),
        lit(0).alias("file_id"),
        (col("id") * 3).alias("entry"),
    )
    chunked_df = chunking.assign_chunks(events_df)
    partition_sizes = (
        chunked_df.groupBy(spark_partition_id())
        .agg(count_if(col("pos") >= 0))
        .collect()
    )
    assert len(partition_sizes) > 1 and max(n for _, n in partition_sizes) < 300_000


def test_chunk_assembly_uses_only_sort_aggregates(spark, standard_tables, explain):
    records_df = read_table(spark, standard_tables, "column_records")
    events_df = records_df.selectExpr(
        "dataset", "chunkindex", "record_id as pos", "data.size as x"
    )
    wide_df, narrow_df = (
        pivot_columns(records_df, c) for c in (ANALYSIS_VECTORS, {"pfmet": "double"})
    )
    for chunks_df in (wide_df, narrow_df, pack_chunks(events_df, ["x"])):
        aggregates = {
            name for name in explain(chunks_df).operators if name.endswith("Aggregate")
        }
        assert aggregates == {"SortAggregate"}


def test_preview_pushes_down_chunk_filter(explain):
    assert re.search(
        r"PushedFilters: .*\((chunkindex|dataset),", explain("preview_events").text
    )
