"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from eventloom.runtime import create_local_dataframe
from eventloom.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        # The suite runs hundreds of jobs too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # AQE would coalesce tiny tables into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("eventloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the standard tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def standard_tables(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(params=["broadcast", "shuffle"])
def any_join_strategy(request, monkeypatch):
    """Run a test with default settings, then with broadcasting of computed tables disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr("eventloom.runtime.MAX_BROADCAST_BYTES", -1)


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Return a function that patches a store class to count chunk reads, including repeats."""

    def patch_store(store_cls):
        read_count = spark.sparkContext.accumulator(0)
        original_chunks = store_cls.chunks

        def count_rows(batches):
            for batch in batches:
                read_count.add(batch.num_rows)
                yield batch

        def patched_chunks(*args):
            df = original_chunks(*args)
            return df.mapInArrow(count_rows, df.schema)

        monkeypatch.setattr(store_cls, "chunks", patched_chunks)
        return read_count

    return patch_store
