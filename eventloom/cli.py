"""Load, analyse, extend and inspect stores of collision events."""

from __future__ import annotations

import argparse
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from eventloom.errors import EventloomError, InputError
from eventloom.jobs.analyse import analyse, analyse_resumably
from eventloom.jobs.derive import (
    derive_events,
    derive_fragments,
    derive_new_events,
    refresh_fragments,
)
from eventloom.jobs.ingest import ResumableLoad, ingest, ingest_long
from eventloom.operators.chunks import preview_chunks, preview_events
from eventloom.operators.processors import RESULT
from eventloom.plans import find_plans
from eventloom.schema import (
    COLLISIONS_SCHEMA,
    DEFAULT_CHUNK_SIZE,
    FRAGMENTS_SCHEMA,
    LONG_RECORDS_SCHEMA,
    PARTIAL_RESULTS_SCHEMA,
)
from eventloom.session import build_session
from eventloom.sources.event_sources import FileSource, build_file_catalog
from eventloom.sources.event_store import EventStore
from eventloom.sources.results import load_result, save_result
from eventloom.sources.vector_stores import FragmentStore, LongStore
from eventloom.streaming.base import read_file_stream
from eventloom.streaming.chunks import ChunkAssembly, LiveDerivation, RunningTotals
from eventloom.streaming.events import ContinuousIngest, HourlyMonitor, LiveHistogram

LAYOUTS = {"events": EventStore, "long": LongStore, "fragments": FragmentStore}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A failure that the user can mend ends with its message and status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("eventloom").setLevel(logging.INFO)
    if options.command is None:
        for name, plan in sorted(find_plans().items()):
            print(f"{name:28}{plan.__doc__.splitlines()[0]}")
        return
    try:
        options.command(build_session(master=options.master), options)
    except EventloomError as error:
        sys.exit(f"eventloom: {error}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a sample set's files into a store."""
    if options.catalog:
        catalog = spark.read.parquet(options.catalog)
    else:
        catalog = build_file_catalog(spark, options.files)
    source = FileSource(catalog, options.files, options.format)
    store = LAYOUTS[options.layout](spark, options.store)
    load = options.manifest, options.sample_set, source, store, options.chunk_size
    if options.layout == "long":
        if options.instalments or options.upsert:
            raise InputError("a long store is loaded in one go, as a whole")
        print(f"stored {ingest_long(*load, strict=options.strict).events} events")
    elif options.instalments:
        ResumableLoad(*load, options.instalments, options.strict, options.label).run()
    else:
        print(
            f"stored {ingest(*load, strict=options.strict, upsert=options.upsert).events} events"
        )


def _analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a processor on every chunk of a store and save the merged result."""
    job = {
        "store": LAYOUTS[options.layout](spark, options.store),
        "processor": options.processor(),
        "output": options.output,
        "corrections": (
            spark.read.parquet(options.corrections) if options.corrections else None
        ),
        "strict": options.strict,
        "side_inputs": {
            name: load_result(spark, path, name) for name, path in options.side_input
        },
    }
    if options.instalments:
        analyse_resumably(**job, instalments=options.instalments).show()
    else:
        analyse(**job).show()


def _derive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a derived column to a store."""
    if options.layout == "events":
        derive = derive_new_events if options.only_new else derive_events
        derive(EventStore(spark, options.store), options.derivation)
    elif options.only_new:
        refresh_fragments(FragmentStore(spark, options.store), options.derivation)
    else:
        derive_fragments(
            FragmentStore(spark, options.store), options.derivation, options.strict
        )


def _view(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first events of a store."""
    store = LAYOUTS[options.layout](spark, options.store)
    if options.layout == "events":
        events = preview_events(
            store.scan(options.columns), options.events, store.scan([]).columns
        )
    else:
        events = preview_chunks(store.chunks(options.columns), options.events)
    events.show(options.events, truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a store or result current with the files that arrive in a folder."""
    if options.ingest:
        job = ContinuousIngest(EventStore(spark, options.output))
        schema = COLLISIONS_SCHEMA
    elif options.monitor:
        job = HourlyMonitor(spark, options.output)
        schema = COLLISIONS_SCHEMA
    elif options.histogram:
        job = LiveHistogram(spark, options.output, options.histogram)
        schema = COLLISIONS_SCHEMA
    elif options.processor:
        job = ChunkAssembly(spark, options.output, options.processor())
        schema = LONG_RECORDS_SCHEMA
    elif options.derivation:
        job = LiveDerivation(spark, options.output, options.derivation)
        schema = FRAGMENTS_SCHEMA
    else:
        job = RunningTotals(spark, options.output)
        schema = PARTIAL_RESULTS_SCHEMA
    stream = read_file_stream(
        spark, options.inbox, options.schema or schema, options.files_per_batch
    )
    job.start(stream, options.interval).awaitTermination()
    job.read().show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made plan on a folder of tables."""
    result = find_plans()[options.plan](spark, options.data)
    if options.output:
        result = save_result(options.output, RESULT, result)
    result.show()


def _user_code(name: str) -> object:
    """Import ``module:attribute``, and let that module travel to the executors with the tasks."""
    if ":" not in name:
        raise argparse.ArgumentTypeError(f"expected module:attribute, not '{name}'")
    found = pkgutil.resolve_name(name)
    cloudpickle.register_pickle_by_value(sys.modules[name.partition(":")[0]])
    return found


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *layouts: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(command=action)
        if layouts:
            sub.add_argument("--store", required=True)
            sub.add_argument("--layout", choices=layouts, default="events")
        return sub

    strict = {
        "action": "store_true",
        "help": "fail on damaged input instead of reporting it",
    }
    instalments = {
        "type": int,
        "help": "work in so many parts, so that a rerun can resume",
    }

    sub = command(_ingest, "events", "long")
    sub.add_argument(
        "--manifest", required=True, help="a JSON file, or a folder of them"
    )
    sub.add_argument("--sample-set", required=True)
    sub.add_argument(
        "--files", required=True, help="the folder that the listed paths start from"
    )
    sub.add_argument(
        "--format", default="parquet", help="the Spark file format of those files"
    )
    sub.add_argument(
        "--catalog", help="a table of file_id and path; by default, --files is listed"
    )
    sub.add_argument("--chunk-size", type=int, default=DEFAULT_CHUNK_SIZE)
    sub.add_argument("--strict", **strict)
    sub.add_argument(
        "--label", default="", help="a new one repeats a finished resumable load"
    )
    mode = sub.add_mutually_exclusive_group()
    mode.add_argument(
        "--upsert", action="store_true", help="keep the store's other datasets"
    )
    mode.add_argument("--instalments", **instalments)

    sub = command(_analyse, *LAYOUTS)
    sub.add_argument(
        "--processor", required=True, type=_user_code, help="module:ProcessorClass"
    )
    sub.add_argument("--output", required=True)
    sub.add_argument("--corrections", help="a table of correction cells")
    sub.add_argument(
        "--side-input",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FOLDER"),
        help="a table that an earlier job saved under this name",
    )
    sub.add_argument("--strict", **strict)
    sub.add_argument("--instalments", **instalments)

    sub = command(_derive, "events", "fragments")
    sub.add_argument(
        "--derivation", required=True, type=_user_code, help="module:DERIVATION"
    )
    sub.add_argument(
        "--only-new", action="store_true", help="skip what is derived already"
    )
    sub.add_argument("--strict", **strict)

    sub = command(_view, *LAYOUTS)
    sub.add_argument("columns", nargs="+")
    sub.add_argument("--events", type=int, default=10)

    sub = command(_stream)
    sub.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    sub.add_argument("--output", required=True)
    sub.add_argument("--schema", help="their columns in DDL, if not the standard ones")
    sub.add_argument("--files-per-batch", type=int, default=1000)
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    job = sub.add_mutually_exclusive_group(required=True)
    job.add_argument(
        "--ingest", action="store_true", help="append events to an event store"
    )
    job.add_argument(
        "--monitor", action="store_true", help="count events per hour of recording"
    )
    job.add_argument(
        "--histogram", type=_user_code, help="module:function that aggregates events"
    )
    job.add_argument(
        "--processor", type=_user_code, help="module:ProcessorClass for long records"
    )
    job.add_argument(
        "--derivation", type=_user_code, help="module:DERIVATION for fragments"
    )
    job.add_argument("--totals", action="store_true", help="add up per-chunk results")

    sub = command(_run)
    sub.add_argument("plan", choices=find_plans(), metavar="PLAN")
    sub.add_argument("--data", required=True, help="the folder of the tables")
    sub.add_argument("--output", help="also save the returned table here")

    commands.add_parser("plans", help="List the ready-made plans.").set_defaults(
        command=None
    )
    return parser
