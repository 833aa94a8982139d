"""Parquet event store with one row per event, partitioned by dataset.

Parquet is a compressed columnar format, so a scan reads only the requested datasets and columns.
Derived columns are stored separately with just the event key, and are joined back only when an
event scan requests them together with other columns.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from eventloom.errors import SchemaError, StoreError
from eventloom.functions.values import column
from eventloom.operators.chunking import cluster_by_dataset
from eventloom.operators.chunks import Columns, pack_chunks
from eventloom.operators.columns import require_columns, require_distinct_names
from eventloom.runtime import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
    broadcast_if_small_on_disk,
)
from eventloom.schema import CHUNK_KEY, EVENT_KEY, SOURCE_KEY
from eventloom.sources.ledger import (
    DEFAULT_COMPRESSION,
    Ledger,
    Part,
    Snapshot,
    compact_recent_parts,
    union_by_name,
)

log = logging.getLogger(__name__)

EVENTS, COLUMNS = "events", "columns"
MAX_DATASETS = 100_000

# Partition by hash because a dataset name may be too long or invalid as a directory name.
_PARTITION_COLUMN = "dataset_hash"
_Tables = Mapping[str, Sequence[Part]]


@dataclass(frozen=True)
class Backlog:
    """Events not yet covered by a column append.

    ``events`` holds the count per dataset. For datasets in ``after``, only events loaded after
    that commit version are included; for the rest, all events are.
    """

    events: Mapping[str, int]
    after: Mapping[str, int]


class EventStore:
    """Event store at ``path``, keyed by dataset, chunk and position, or dataset, file and entry.

    Every write is validated by reading it back and then committed atomically. ``tables`` lets a
    job include its own metadata tables in the same commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, compression: str = DEFAULT_COMPRESSION
    ) -> None:
        self.spark = spark
        self.ledger = Ledger(spark, path, {"compression": compression})

    def replace(
        self,
        events: DataFrame,
        tables: _Tables | None = None,
        clustered: bool | None = None,
    ) -> int:
        """Overwrite the entire store with ``events`` and return the number of rows written.

        Events that are already ``clustered`` by dataset are written without a shuffle.
        """
        base = self.ledger.snapshot().emptied()
        part = self.write_part(events, clustered=clustered)
        self.ledger.commit(base, {EVENTS: [part], **(tables or {})})
        return part.rows

    def upsert(self, events: DataFrame, tables: _Tables | None = None) -> int:
        """Replace or insert the datasets in ``events``, leaving other datasets unchanged."""
        base = self.ledger.snapshot()
        self._require_same_key(events, base)
        part = self.write_part(events)
        retained = {
            table: _exclude_datasets(base.parts(table), _get_dataset_stats(part))
            for table in (EVENTS, COLUMNS)
        }
        self.ledger.commit(
            base, {**retained, EVENTS: [*retained[EVENTS], part], **(tables or {})}
        )
        return part.rows

    def extend(self, events: DataFrame, tables: _Tables | None = None) -> int:
        """Append events, raising ``StoreError`` if that would create duplicate keys.

        Chunk indices must continue from ``next_chunks``.
        """
        base = self.ledger.snapshot()
        part = self._write_load(events, base)
        self._require_new_keys(part, base)
        self.ledger.commit(
            base, {EVENTS: self._with_load(base, part), **(tables or {})}
        )
        return part.rows

    def append_columns(
        self, columns_df: DataFrame, backlog: Backlog | None = None
    ) -> int:
        """Add new columns or update existing ones, and return their version (starting at 1).

        For each dataset it contains, ``columns_df`` must have the key and new values of every
        stored event, or of only the events in ``backlog`` if one is given.
        """
        base = self._loaded_snapshot()
        self._require_same_key(columns_df, base)
        part = self.write_part(columns_df, COLUMNS, clustered=True)
        after_versions = backlog.after if backlog else {}
        covered_parts = _get_loads_after(base.parts(EVENTS), after_versions)
        for dataset in _get_dataset_stats(part):
            if _compute_fingerprint([part], dataset) != _compute_fingerprint(
                covered_parts, dataset
            ):
                raise StoreError(
                    f"the new columns do not match the stored events of '{dataset}'"
                )
        version = base.notes.get("column_version", 0) + 1
        versioned_part = _with_details(
            part, version=version, after=after_versions, until=base.version
        )
        self.ledger.commit(
            base,
            {COLUMNS: [*base.parts(COLUMNS), versioned_part]},
            {"column_version": version},
        )
        return version

    def backlog(self, columns: Sequence[str]) -> Backlog:
        """Return the events not yet covered by appends of these columns, using only metadata."""
        return _compute_backlog(self._loaded_snapshot(), columns)

    def compact(self) -> int:
        """Compact all loads and appended columns into a single part with the same data.

        Appended columns become regular event columns, so their next ``backlog`` has all events.
        """
        base = self._loaded_snapshot()
        part = self.write_part(self.scan(), clustered=False)
        self.ledger.commit(base, {EVENTS: [part], COLUMNS: []})
        return part.rows

    def column_names(self) -> list[str]:
        """Return the names of all stored and appended columns."""
        snapshot = self._loaded_snapshot()
        return _get_column_names([*snapshot.parts(EVENTS), *snapshot.parts(COLUMNS)])

    def scan(
        self,
        columns: Sequence[str] | None = None,
        datasets: Collection[str] | None = None,
        with_versions: bool = False,
        backlog: Backlog | None = None,
    ) -> DataFrame:
        """Read the key and ``columns`` for ``datasets`` or a ``backlog``. Defaults to all data.

        Each event takes a column's value from the latest append that covers it; the number of
        uncovered events is logged as a warning. ``with_versions`` adds ``<column>_version`` for
        appended columns. An unknown column raises an error; an unknown dataset matches no rows.
        """
        snapshot = self._loaded_snapshot()
        key_cols = _get_key_columns(snapshot)
        event_parts = snapshot.parts(EVENTS)
        column_parts = snapshot.parts(COLUMNS)
        available_cols = _get_column_names([*event_parts, *column_parts])
        selected_cols = [
            name
            for name in (available_cols if columns is None else columns)
            if name not in key_cols
        ]
        require_columns(available_cols, selected_cols, f"a scan of {self.ledger.root}")
        if backlog is not None:
            event_parts = _get_loads_after(event_parts, backlog.after)
            datasets = backlog.events

        events = self._read(event_parts, datasets)
        column_groups = _group_columns_by_parts(selected_cols, column_parts)
        for group_cols, parts in column_groups:
            latest_df = self._newest_values(parts, key_cols, group_cols, datasets)
            if (
                _check_coverage(snapshot, group_cols, datasets)
                and group_cols == selected_cols
                and backlog is None
            ):
                # The append has every event key, so the event parts only supply column types.
                combined_df = latest_df.unionByName(
                    events.limit(0), allowMissingColumns=True
                )
            else:
                combined_df = events.join(
                    broadcast_if_small_on_disk(latest_df), key_cols, "left"
                )
            events = _overlay_appended_columns(combined_df, group_cols, with_versions)
        if with_versions:
            selected_cols += [
                f"{name}_version"
                for group_cols, _ in column_groups
                for name in group_cols
            ]
        return events.select(*key_cols, *map(column, selected_cols))

    def chunks(self, columns: Columns) -> DataFrame:
        """Read ``columns`` as a chunk frame, aligning appended columns by chunk without a join."""
        snapshot = self._loaded_snapshot()
        key_cols = _get_key_columns(snapshot)
        event_parts = snapshot.parts(EVENTS)
        column_parts = snapshot.parts(COLUMNS)
        available_cols = _get_column_names([*event_parts, *column_parts])
        require_columns(available_cols, columns, f"a scan of {self.ledger.root}")
        overlays = []
        for group_cols, parts in _group_columns_by_parts(
            (name for name in columns if name not in key_cols), column_parts
        ):
            _check_coverage(snapshot, group_cols, None)
            overlays.append(
                self._newest_values(parts, key_cols, group_cols, None).select(
                    *key_cols, "_new.*"
                )
            )
        return pack_chunks(self._read(event_parts, None), columns, overlays)

    def chunk_keys(self, columns: Iterable[str]) -> DataFrame:
        """Return each event's chunk key. ``columns`` is ignored, as all chunks have all columns."""
        return self.scan([]).select(*CHUNK_KEY)

    def next_chunks(self) -> dict[str, int]:
        """Return the next unused chunk index for each stored dataset, using only metadata."""
        return _get_next_chunk_indices(self.ledger.snapshot())

    def write_part(
        self, events: DataFrame, table: str = EVENTS, clustered: bool | None = None
    ) -> Part:
        """Write and validate events without committing them.

        Events are shuffled first unless already ``clustered`` by dataset, which is assumed by
        default for events keyed by chunk and position.
        """
        key_cols = _infer_key_columns(events.columns)
        require_distinct_names([*events.columns, _PARTITION_COLUMN])
        if not ("pos" in key_cols if clustered is None else clustered):
            events = cluster_by_dataset(events, key_cols)
        output_df = events.withColumn(_PARTITION_COLUMN, xxhash64("dataset"))
        part = self.ledger.write(output_df, table, [_PARTITION_COLUMN])

        agg_exprs = [
            F.count("*").alias("events"),
            bit_xor(xxhash64(*key_cols[1:])).alias("key_hash"),
        ]
        if "chunkindex" in key_cols:
            chunk_index = col("chunkindex")
            agg_exprs += [
                F.min(chunk_index).alias("first_chunk"),
                (F.max(chunk_index) + 1).alias("next_chunk"),
            ]
        (written_df,) = self.ledger.scans([part])
        stats_df = written_df.groupBy("dataset").agg(
            *agg_exprs, xxhash64("dataset").alias("hash")
        )
        rows = collect_bounded(stats_df, MAX_DATASETS, "datasets in one write")
        actual_count = sum(row.events for row in rows if row.dataset is not None)
        if actual_count != part.rows or len({row.hash for row in rows}) != len(rows):
            raise StoreError(
                f"wrote {part.rows} events to {self.ledger.root}, found {actual_count}"
            )
        dataset_stats = {
            row.dataset: dict(zip(stats_df.columns[1:], row[1:])) for row in rows
        }
        return replace(part, details={"datasets": dataset_stats})

    def write_extension(self, events: DataFrame, base: Snapshot) -> _Tables:
        """Write newly indexed events and return the table parts to commit on top of ``base``."""
        return {EVENTS: self._with_load(base, self._write_load(events, base))}

    def _write_load(self, events: DataFrame, base: Snapshot) -> Part:
        self._require_same_key(events, base)
        part = self.write_part(events)
        next_indices = _get_next_chunk_indices(base)
        for dataset, stats in _get_dataset_stats(part).items():
            if stats.get("first_chunk", 0) < next_indices.get(dataset, 0):
                raise StoreError(
                    f"dataset '{dataset}' already has a chunk {stats['first_chunk']}"
                )
        return _with_details(part, load=base.version + 1)

    def _require_new_keys(self, part: Part, base: Snapshot) -> None:
        """Check for duplicate keys within a load and against stored events from the same files."""
        key_cols = _infer_key_columns(_get_column_names([part]))
        keys_df = self._read([part], None).select(key_cols)
        if "file_id" in key_cols and base.parts(EVENTS):
            file_ids_df = broadcast_if_small(keys_df.select("file_id").distinct())
            existing_df = self._read(base.parts(EVENTS), _get_dataset_stats(part))
            keys_df = keys_df.unionByName(
                existing_df.select(key_cols).join(file_ids_df, "file_id", "left_semi")
            )
        if (
            duplicate := keys_df.groupBy(key_cols)
            .count()
            .filter(col("count") > 1)
            .select(key_cols)
            .first()
        ):
            raise StoreError(
                f"the load would store the event {duplicate.asDict()} twice"
            )

    def _with_load(self, base: Snapshot, part: Part) -> list[Part]:
        """Return the event parts with ``part`` added and small recent parts compacted.

        Parts already covered by a column append are excluded from compaction.
        """

        def merge_parts(parts: Sequence[Part]) -> Part:
            merged_part = self.write_part(self._read(parts, None), clustered=False)
            return _with_details(merged_part, load=_get_load_version(part))

        covered_version = max(
            (column_part.details["until"] for column_part in base.parts(COLUMNS)),
            default=0,
        )
        covered_parts = [
            load
            for load in base.parts(EVENTS)
            if _get_load_version(load) <= covered_version
        ]
        recent_parts = [
            load
            for load in base.parts(EVENTS)
            if _get_load_version(load) > covered_version
        ]
        return [
            *covered_parts,
            *compact_recent_parts([*recent_parts, part], merge_parts),
        ]

    def _loaded_snapshot(self) -> Snapshot:
        snapshot = self.ledger.snapshot()
        if not snapshot.parts(EVENTS):
            raise StoreError(f"there is no event store at {self.ledger.root}")
        return snapshot

    def _require_same_key(self, events: DataFrame, snapshot: Snapshot) -> None:
        if snapshot.parts(EVENTS) and _get_key_columns(snapshot) != _infer_key_columns(
            events.columns
        ):
            raise SchemaError(
                f"events in {self.ledger.root} are keyed by {_get_key_columns(snapshot)}"
            )

    def _read(
        self, parts: Sequence[Part], datasets: Collection[str] | None
    ) -> DataFrame:
        """Read only the partitions for ``datasets``, keeping the merged schema of all parts."""
        partitions = [
            replace(part, folder=f"{part.folder}/{_PARTITION_COLUMN}={stats['hash']}")
            for part in parts
            for dataset, stats in _get_dataset_stats(part).items()
            if datasets is None or dataset in datasets
        ]
        pruned_schemas = {part.schema for part in parts} - {
            partition.schema for partition in partitions
        }
        empty_dfs = [
            create_local_dataframe(self.spark, [], schema)
            for schema in sorted(pruned_schemas)
        ]
        return union_by_name([*self.ledger.scans(partitions), *empty_dfs])

    def _newest_values(
        self,
        parts: Sequence[Part],
        key_cols: Sequence[str],
        columns: Sequence[str],
        datasets: Collection[str] | None,
    ) -> DataFrame:
        """Return each event's ``_new`` values and ``_version`` from the latest part that has it."""
        remaining_datasets = {
            dataset for part in parts for dataset in _get_dataset_stats(part)
        }
        if datasets is not None:
            remaining_datasets &= set(datasets)
        dfs = []
        for part in reversed(parts):
            values = struct(*map(column, columns)).alias("_new")
            version = lit(part.details["version"]).alias("_version")
            dfs.append(
                self._read([part], remaining_datasets).select(
                    *key_cols, values, version
                )
            )
            remaining_datasets = remaining_datasets - (
                _get_dataset_stats(part).keys() - part.details["after"].keys()
            )
        return union_by_name(dfs)


def _get_load_version(part: Part) -> int:
    """Return the commit version that added this part. A dataset's initial load counts as 1."""
    return part.details.get("load", 1)


def _with_details(part: Part, **details: Any) -> Part:
    return replace(part, details={**part.details, **details})


def _get_loads_after(
    event_parts: Iterable[Part], after_versions: Mapping[str, int]
) -> list[Part]:
    """Filter each part to the datasets it loaded after their version in ``after_versions``."""

    def filter_datasets(part: Part) -> Part:
        newer_stats = {
            dataset: stats
            for dataset, stats in _get_dataset_stats(part).items()
            if _get_load_version(part) > after_versions.get(dataset, 0)
        }
        return _with_details(part, datasets=newer_stats)

    return list(map(filter_datasets, event_parts))


def _compute_backlog(snapshot: Snapshot, columns: Sequence[str]) -> Backlog:
    """Compute the backlog of events not yet covered by appends of ``columns``.

    Appends cover a dataset's loads up to a commit version. If that version differs between the
    columns, the whole dataset is treated as uncovered.
    """
    covered_versions: dict[str, dict[str, int]] = {name: {} for name in columns}
    for column_part in snapshot.parts(COLUMNS):
        for name in covered_versions.keys() & _get_column_names([column_part]):
            covered_versions[name] |= dict.fromkeys(
                _get_dataset_stats(column_part), column_part.details["until"]
            )
    first, *others = covered_versions.values()
    after_versions = {
        dataset: version
        for dataset, version in first.items()
        if all(other.get(dataset) == version for other in others)
    }

    event_counts: Counter[str] = Counter()
    for part in _get_loads_after(snapshot.parts(EVENTS), after_versions):
        event_counts.update(
            {
                dataset: stats["events"]
                for dataset, stats in _get_dataset_stats(part).items()
            }
        )
    return Backlog(
        dict(event_counts),
        {
            dataset: after_versions[dataset]
            for dataset in event_counts.keys() & after_versions
        },
    )


def _check_coverage(
    snapshot: Snapshot, columns: Sequence[str], datasets: Collection[str] | None
) -> bool:
    """Return whether columns appended together cover all events, logging a warning if not."""
    backlog_counts = _compute_backlog(snapshot, columns[:1]).events.items()
    if uncovered_count := sum(
        count
        for dataset, count in backlog_counts
        if datasets is None or dataset in datasets
    ):
        log.warning(
            "%d events have no appended %s yet", uncovered_count, ", ".join(columns)
        )
    return not uncovered_count


def _group_columns_by_parts(
    columns: Iterable[str], parts: Sequence[Part]
) -> list[tuple[list[str], list[Part]]]:
    """Group appended ``columns`` by the parts that contain them, so each group needs one join."""
    columns_by_part = [_get_column_names([part]) for part in parts]
    groups: dict[tuple[int, ...], list[str]] = {}
    for name in columns:
        if part_indices := tuple(
            index
            for index, part_cols in enumerate(columns_by_part)
            if name in part_cols
        ):
            groups.setdefault(part_indices, []).append(name)
    return [
        (group, [parts[index] for index in part_indices])
        for part_indices, group in groups.items()
    ]


def _overlay_appended_columns(
    joined_df: DataFrame, columns: Sequence[str], with_versions: bool
) -> DataFrame:
    """Use appended values for events that have them, falling back to the original values."""
    version = col("_version")
    exprs = {}
    for name in columns:
        exprs[name] = col("_new")[name]
        if name in joined_df.columns:
            exprs[name] = when(version.isNull(), column(name)).otherwise(exprs[name])
        if with_versions:
            exprs[f"{name}_version"] = version
    return joined_df.withColumns(exprs).drop("_new", "_version")


def _infer_key_columns(columns: Sequence[str]) -> list[str]:
    for key_cols in (EVENT_KEY, ("dataset", *SOURCE_KEY)):
        if set(key_cols) <= set(columns):
            return list(key_cols)
    raise SchemaError(
        "events need a dataset and either chunkindex and pos or file_id and entry"
    )


def _get_key_columns(snapshot: Snapshot) -> list[str]:
    return _infer_key_columns(_get_column_names(snapshot.parts(EVENTS)[:1]))


def _get_column_names(parts: Iterable[Part]) -> list[str]:
    schemas = dict.fromkeys(part.schema for part in parts)
    return list(
        dict.fromkeys(name for ddl in schemas for name in StructType.fromDDL(ddl).names)
    )


def _get_dataset_stats(part: Part) -> Mapping[str, Mapping[str, int]]:
    return part.details["datasets"]


def _exclude_datasets(parts: Iterable[Part], datasets: Collection[str]) -> list[Part]:
    """Remove ``datasets`` from each part's metadata and drop parts that become empty."""
    retained_parts = []
    for part in parts:
        remaining_stats = {
            dataset: stats
            for dataset, stats in _get_dataset_stats(part).items()
            if dataset not in datasets
        }
        if remaining_stats:
            retained_parts.append(_with_details(part, datasets=remaining_stats))
    return retained_parts


def _compute_fingerprint(parts: Iterable[Part], dataset: str) -> tuple[int, int]:
    """Return a dataset's event count and an order-independent hash of its event keys."""
    event_count = key_hash = 0
    for part in parts:
        if stats := _get_dataset_stats(part).get(dataset):
            event_count = event_count + stats["events"]
            key_hash = key_hash ^ stats["key_hash"]
    return event_count, key_hash


def _get_next_chunk_indices(snapshot: Snapshot) -> dict[str, int]:
    next_indices: dict[str, int] = {}
    for part in snapshot.parts(EVENTS):
        for dataset, stats in _get_dataset_stats(part).items():
            next_indices[dataset] = max(
                next_indices.get(dataset, 0), stats.get("next_chunk", 0)
            )
    return next_indices
