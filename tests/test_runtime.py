from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from eventloom import session
from eventloom.errors import EventloomError, TooLargeError
from eventloom.runtime import collect_bounded, checkpoint_with_metrics, get_scratch_dir
from eventloom.session import default_settings
from eventloom.sources.ledger import Part, compact_recent_parts


def make_stub_session(master, checkpoint_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_dir_uses_configured_checkpoint_dir():
    stub_session = make_stub_session("yarn", "hdfs:///scratch/")
    assert get_scratch_dir(stub_session) == "hdfs:///scratch"
    assert stub_session.sparkContext.getCheckpointDir() == "hdfs:///scratch/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(EventloomError, match="spark.checkpoint.dir"):
        get_scratch_dir(make_stub_session(master))


def test_local_session_reuses_scratch_dir():
    stub_session = make_stub_session("local[2]")
    assert get_scratch_dir(stub_session) == get_scratch_dir(stub_session)


def test_size_estimate_includes_strings_and_arrays(frame, monkeypatch):
    monkeypatch.setattr("eventloom.runtime.MAX_BROADCAST_BYTES", 1000)
    schema = "name string, nested struct<values: array<int>>"
    assert checkpoint_with_metrics(
        frame(schema, [("short", ([1],)), (None, None)])
    ).is_small
    assert not checkpoint_with_metrics(frame(schema, [("x" * 2000, None)])).is_small
    assert not checkpoint_with_metrics(
        frame(schema, [("short", ([1] * 500,))])
    ).is_small


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_default_settings_respect_session_conf_and_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("4", "7")
    assert spark.conf.get(unset_key, None) is None


def test_default_settings_persist_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"eventloom.test": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("eventloom.test") == "on"
    assert spark.conf.get("eventloom.test", None) is None


def test_closures_referencing_package_modules_are_picklable():
    assert cloudpickle.dumps(lambda: session.DEFAULT_CONF)


def test_compact_recent_parts_bounds_part_count_and_write_amplification():
    parts, rows_rewritten = [], []

    def merge(recent_parts):
        rows_rewritten.append(sum(part.rows for part in recent_parts))
        return Part("", "", rows_rewritten[-1])

    for i in range(5000):
        parts = compact_recent_parts([*parts, Part("", "", i % 3)], merge)
        assert len(parts) <= 20
    assert sum(part.rows for part in parts) == 4999 and sum(rows_rewritten) < 13 * 4999
