import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventloom import cli
from eventloom.errors import InputError, SchemaError, StoreError, UnknownSampleSet
from eventloom.jobs.ingest import ResumableLoad, ingest, ingest_long, ingest_new_files
from eventloom.operators.chunks import expand_chunks
from eventloom.session import default_settings
from eventloom.sources.event_sources import FileSource, build_file_catalog
from eventloom.sources.event_store import EventStore
from eventloom.sources.results import load_result, save_result
from eventloom.sources.vector_stores import LongStore
from tests.builders import get_parquet_mtimes
from tests.comparison import assert_rows

# The signal files are listed in reverse alphabetical order and have different schemas.
FILES = {
    "b 1/é%20.parquet": {
        "pfmet": [0.5, 1.5, 2.0],
        "k": [0, 1, 2],
        "jagged": [[1], [], [2, 3]],
    },
    "a[0].parquet": {"pfmet": [0.25, 30.0]},
    "c.parquet": {"k": [0, 1], "pfmet": [-1.0, 1.0]},
}
B, A, C = FILES
MANIFEST = {
    "main": {"sig": [B, A, B], "bkg": [C], "empty": []},
    "other": {"x": [C, "lost"]},
}
EXPECTED_ROWS = [
    ("sig", 0, 0, 0.5, 0),
    ("sig", 0, 1, 1.5, 1),
    ("sig", 1, 0, 2.0, 2),
    ("sig", 1, 1, 0.25, None),
    ("sig", 2, 0, 30.0, None),
    ("bkg", 0, 0, -1.0, 0),
    ("bkg", 0, 1, 1.0, 1),
]


class IngestEnvironment:
    """Source files, manifests and a store in one temporary directory."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.manifests = str(folder / "manifests")
        self.files = str(folder / "files")
        self.store = EventStore(spark, folder / "store")
        self.write_manifest("1.json", json.dumps(MANIFEST))
        for path, columns in FILES.items():
            self.write_file(path, columns)

    def write_manifest(self, name, text):
        (self.folder / "manifests").mkdir(exist_ok=True)
        (self.folder / "manifests" / name).write_text(text)

    def write_file(self, path, columns):
        (self.folder / "files" / path).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), self.folder / "files" / path)

    def load(self, sample_set="main", job=ingest, **options):
        source = FileSource(build_file_catalog(self.spark, self.files), self.files)
        return job(self.manifests, sample_set, source, self.store, 2, **options)

    def stored(self):
        return self.store.scan(["pfmet", "k"])


@pytest.fixture
def site(spark, tmp_path):
    return IngestEnvironment(spark, tmp_path)


@pytest.mark.parametrize("large_file", [1, 1000], ids=["in_place", "shuffled"])
def test_chunks_follow_manifest_order_and_span_files(site, monkeypatch, large_file):
    monkeypatch.setattr(
        "eventloom.operators.chunking.MIN_EVENTS_PER_UNMOVED_FILE", large_file
    )
    # A deliberately corrupt test file that is not listed in any manifest.
    (site.folder / "files" / "unlisted.parquet").write_text("not Parquet")
    report = site.load(strict=True)
    assert (report.events, report.skipped_columns, report.problems.count()) == (
        7,
        ["jagged"],
        0,
    )
    assert_rows(site.stored(), EXPECTED_ROWS)


def test_input_problems_are_reported_or_raise_without_writing_in_strict_mode(site):
    site.load()
    with pytest.raises(UnknownSampleSet):
        site.load("Main")
    with pytest.raises(InputError, match="unknown path: lost"):
        site.load("other", strict=True)
    # Deliberately malformed test manifests.
    site.write_manifest("2.json", '{"main": {"sig": ["c.parquet"]}')
    site.write_manifest("3.json", "")
    with pytest.raises(InputError, match="unreadable manifest"):
        site.load(strict=True)
    assert_rows(site.stored(), EXPECTED_ROWS)

    problems = site.load("other").problems.collect()
    assert sorted(row.subject.split("/")[-1] for row in problems) == [
        "2.json",
        "3.json",
        "lost",
    ]
    assert_rows(site.stored(), [("x", *row[1:]) for row in EXPECTED_ROWS[5:]])


def test_rejects_source_column_named_dataset(site):
    site.write_file(C, {"dataset": ["x"]})
    with pytest.raises(SchemaError, match="dataset"):
        site.load()


def test_preserves_unsigned_trigger_bits(site):
    site.write_file(
        C, {"triggerBits": pa.array([2**64 - 1, 2**63, 2**53 + 1], pa.uint64())}
    )
    site.load("other")
    trigger_bits_df = site.store.scan(["triggerBits"]).select("triggerBits")
    assert trigger_bits_df.dtypes == [("triggerBits", "bigint")]
    assert_rows(trigger_bits_df, [(-1,), (-(2**63),), (2**53 + 1,)])


def test_preserves_csv_row_order_across_input_splits(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        "k\n" + "".join(f"{k}\n" for k in range(500))
    )
    (tmp_path / "manifest.json").write_text(json.dumps({"main": {"d": ["a.csv"]}}))
    root = str(tmp_path / "files")
    store = EventStore(spark, tmp_path / "store")
    source = FileSource(
        build_file_catalog(spark, root), root, "csv", "k int", {"header": "true"}
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        ingest(str(tmp_path / "manifest.json"), "main", source, store, chunk_size=100)
    assert_rows(store.scan(["k"]), [("d", *divmod(k, 100), k) for k in range(500)])


def test_rejects_manifest_listing_hidden_file(site, frame):
    site.write_file("_hidden.parquet", FILES[C])
    site.write_manifest("2.json", json.dumps({"odd": {"d": [C, "_hidden.parquet"]}}))
    catalog_df = frame("file_id int, path string", enumerate([C, "_hidden.parquet"]))
    with pytest.raises(InputError, match="_hidden.parquet"):
        ingest(site.manifests, "odd", FileSource(catalog_df, site.files), site.store)


def test_resumed_load_matches_uninterrupted_load(site):
    site.load("other")
    assert not site.load(job=ResumableLoad, instalments=3).run(stop_after=1)
    assert site.stored().count() == 2
    checkpoint_mtimes = get_parquet_mtimes(site.folder / "store")

    # Changing the manifest or corrupting an already ingested file must not affect the resumed load.
    site.write_manifest("0.json", json.dumps({"main": {"sig": [C]}}))
    (site.folder / "files" / C).write_text("not Parquet")
    assert site.load(job=ResumableLoad).run()
    assert_rows(site.stored(), EXPECTED_ROWS)
    final_mtimes = get_parquet_mtimes(site.folder / "store")
    assert checkpoint_mtimes.items() < final_mtimes.items()
    assert site.load(job=ResumableLoad).run()
    assert get_parquet_mtimes(site.folder / "store") == final_mtimes


def test_load_is_not_committed_if_source_shrinks_before_resume(site):
    site.load(job=ResumableLoad, instalments=2).run(stop_after=1)
    site.write_file(A, {"pfmet": [0.25]})
    with pytest.raises(StoreError, match="7 events became 6"):
        site.load(job=ResumableLoad).run()
    assert site.load(job=ResumableLoad, instalments=1, label="again").run()
    assert site.stored().count() == 6


def test_late_arriving_files_are_appended_idempotently_as_new_chunks(
    spark, frame, tmp_path
):
    store = EventStore(spark, tmp_path)
    schema = "dataset string, file_id int, entry int"
    initial_rows = [("a", 5, entry) for entry in range(3)]
    late_rows = [("a", 1, 0), ("b", 2, 0)]
    batches = (initial_rows, initial_rows + late_rows, initial_rows + late_rows)
    assert [ingest_new_files(frame(schema, rows), store, 2) for rows in batches] == [
        3,
        2,
        0,
    ]
    assert_rows(
        store.scan(["file_id", "load_number"]),
        [
            ("a", 0, 0, 5, 1),
            ("a", 0, 1, 5, 1),
            ("a", 1, 0, 5, 1),
            ("a", 2, 0, 1, 2),
            ("b", 0, 0, 2, 2),
        ],
    )


def test_long_store_ingest_preserves_numeric_values_and_positions(spark, site):
    # This timestamp falls in the daylight saving time gap of the session time zone.
    times = [datetime(2024, 3, 10, 2, 30), None]
    site.write_file(
        C, {"k": [2**62 + 1, 1], "pfmet": [-1.0, 1.0], "at": times, "note": ["a", "b"]}
    )
    site.store = LongStore(spark, site.folder / "long")
    report = site.load(job=ingest_long)
    assert (report.events, report.skipped_columns) == (7, ["jagged", "note"])
    expected = [(*row, None) for row in EXPECTED_ROWS]
    expected[5] = ("bkg", 0, 0, -1.0, 2**62 + 1, 1_710_037_800_000_000)
    with pytest.raises(UnknownSampleSet):
        site.load("absent", ingest_long)
    assert_rows(expand_chunks(site.store.chunks(["pfmet", "k", "at"])), expected)


def test_cli_analyses_long_store_with_side_input(spark, site, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    store_args = ["--store", str(site.folder / "long"), "--layout", "long"]
    output = site.folder / "out"
    source_args = ["--manifest", site.manifests, "--files", site.files]
    cli.main(["ingest", *store_args, *source_args, "--sample-set", "main"])
    save_result(output, "cut", spark.range(1, 2))
    processor_args = [
        "--processor",
        "tests.examples:AboveCut",
        "--side-input",
        "cut",
        str(output),
    ]
    cli.main(["analyse", *store_args, *processor_args, "--output", str(output)])
    assert_rows(load_result(spark, output, "result"), [("sig", 3), ("bkg", 0)])


def test_cli_end_to_end(spark, site, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    store_args = ["--store", site.store.ledger.root]
    output = str(site.folder / "output")
    ingest_args = [
        "ingest",
        *store_args,
        "--manifest",
        site.manifests,
        "--files",
        site.files,
        "--sample-set",
    ]
    cli.main([*ingest_args, "main"])
    processor = "eventloom.plans.processors:MissingMomentumSpectrum"
    with pytest.raises(SystemExit, match="unknown columns: scale1fb"):
        cli.main(["analyse", *store_args, "--processor", processor, "--output", output])

    cli.main(["derive", *store_args, "--derivation", "tests.examples:HALF_WEIGHT"])
    cli.main(
        [
            "derive",
            *store_args,
            "--derivation",
            "tests.examples:HALF_WEIGHT",
            "--only-new",
        ]
    )
    assert len(site.store.ledger.snapshot().parts("columns")) == 1
    cli.main(["analyse", *store_args, "--processor", processor, "--output", output])
    assert_rows(
        load_result(spark, output, "result").drop("sumw2"),
        [
            ("sig", 1, 4, 2.0),
            ("sig", 4, 1, 0.5),
            ("bkg", 0, 1, 0.5),
            ("bkg", 1, 1, 0.5),
        ],
    )
    cli.main(["view", *store_args, "--events", "1", "pfmet"])
    cli.main(["plans"])
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("stored 7 events", "-1.0", "fill_histogram"))
