"""Vector stores in the long and fragment layouts, where each record contains whole vectors."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from eventloom.errors import StoreError
from eventloom.operators.chunks import Columns, with_element_types
from eventloom.operators.columns import require_columns
from eventloom.operators.fragments import (
    compact_fragments,
    filter_has_any_column,
    held,
    merge_fragments,
    vector_names,
)
from eventloom.operators.records import (
    filter_by_column_name,
    pivot_columns,
    infer_element_types,
    get_typed_records,
    unknown_columns,
)
from eventloom.schema import CHUNK_KEY
from eventloom.sources.filesystem import Location
from eventloom.sources.ledger import Ledger, Part, Snapshot, union_by_name
from eventloom.sources.results import log_report_warnings

RECORDS = "records"

# A record can contain half a million values. Readers decode or skip entire row groups, so keep the
# groups small and check their size from the first record instead of after the default 100.
_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _to_naive_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _to_timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(_to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def _resolve_element_types(records: DataFrame, columns: Columns) -> Mapping[str, str]:
    return (
        columns
        if isinstance(columns, Mapping)
        else infer_element_types(records, columns)
    )


class _VectorStore:
    """Base class for stores of immutable records. ``reports`` are committed with each write."""

    id_column: ClassVar[str]
    file_order: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.ledger = Ledger(spark, path, _WRITE_OPTIONS)

    def copy_to(self, path: str) -> Self:
        """Create a shallow clone at ``path``. Records are immutable, so no data is copied."""
        clone = type(self)(self.spark, path)
        snapshot = self.ledger.snapshot()
        linked_parts = [
            Part(
                Location(self.spark, self.ledger.path(p)).qualified(),
                p.schema,
                p.rows,
                True,
            )
            for p in self._parts(snapshot)
        ]
        clone.ledger.commit(
            clone.ledger.snapshot().emptied(), {RECORDS: linked_parts}, snapshot.notes
        )
        return clone

    def records(self) -> DataFrame:
        """Return all records, including superseded ones."""
        return union_by_name(self._scans())

    def replace(self, records: DataFrame, **reports: DataFrame) -> DataFrame:
        """Overwrite the store, assigning IDs if missing, and return the stored records."""
        return self._publish(self.ledger.snapshot().emptied(), records, 0, reports)

    def append(self, records: DataFrame, **reports: DataFrame) -> DataFrame:
        """Append ``records`` with IDs above all existing ones and return them as stored."""
        base = self.ledger.snapshot()
        if not base.parts(RECORDS):
            raise StoreError(
                f"{self.ledger.root} is not a writable store; make one with copy_to"
            )
        ids = union_by_name(
            scan.select(self.id_column)
            for scan in self.ledger.scans(base.parts(RECORDS))
        )
        max_id = ids.agg(F.max(self.id_column)).first()[0]
        first_id = 0 if max_id is None else max_id + 1
        return self._publish(base, records.drop(self.id_column), first_id, reports)

    def _publish(
        self,
        base: Snapshot,
        records: DataFrame,
        first_id: int,
        reports: Mapping[str, DataFrame],
    ) -> DataFrame:
        records = records.sortWithinPartitions(*self.file_order)
        if self.id_column not in records.columns:
            records = records.withColumn(
                self.id_column, monotonically_increasing_id() + first_id
            )
        if "written_at" not in records.columns:
            records = records.withColumn(
                "written_at", _to_timestamp_literal(datetime.now(UTC))
            )
        other_columns = [name for name in records.columns if name != self.id_column]
        records = records.select(self.id_column, *other_columns)
        written_parts = self.ledger.write_all({RECORDS: records, **reports})

        (part,) = written_parts[RECORDS]
        (stored_records,) = self.ledger.scans([part])
        if (stored_count := stored_records.count()) != part.rows:
            raise StoreError(
                f"wrote {part.rows} records to {self.ledger.root}, found {stored_count}"
            )
        snapshot = self.ledger.commit(
            base, {**written_parts, RECORDS: [*base.parts(RECORDS), part]}
        )
        log_report_warnings(self.ledger, snapshot, reports)
        return stored_records

    def _parts(self, snapshot: Snapshot) -> list[Part]:
        """Return the committed parts. A plain Parquet path is a read-only, single-part store."""
        return snapshot.parts(RECORDS) if snapshot.version else [self._plain_part]

    @cached_property
    def _plain_part(self) -> Part:
        schema = self.spark.read.parquet(self.ledger.root).schema
        return Part(self.ledger.root, schema.toDDL(), linked=True)

    def _scans(self) -> list[DataFrame]:
        return self.ledger.scans(self._parts(self.ledger.snapshot()))


class LongStore(_VectorStore):
    """Store with one record per chunk and column, sorted by column name for data skipping."""

    id_column = "record_id"
    file_order = ("column_name", *CHUNK_KEY)

    def chunks(self, columns: Columns) -> DataFrame:
        """Return the latest vectors of the given columns as a chunk DataFrame."""
        records = self.records()
        return pivot_columns(records, _resolve_element_types(records, columns))

    def vectors(self, columns: Columns) -> DataFrame:
        """Return the vectors via ``get_typed_records``, for chunks too large to fit in one row."""
        records = self.records()
        return get_typed_records(records, _resolve_element_types(records, columns))

    def longest_vector(self, columns: Collection[str]) -> int:
        """Return the maximum declared vector size in ``columns`` without reading the vectors."""
        records = filter_by_column_name(self.records(), columns)
        return records.agg(F.max("data.size")).first()[0] or 0

    def chunk_keys(self, columns: Collection[str]) -> DataFrame:
        """Return the chunk key of each record in ``columns`` without reading the vectors."""
        return filter_by_column_name(self.records(), columns).select(*CHUNK_KEY)

    def unknown_columns(self, columns: Collection[str]) -> DataFrame:
        """Return the names with no records. Names are row values, so schema checks miss them."""
        return unknown_columns(self.records(), columns)


class FragmentStore(_VectorStore):
    """Store where each record has a subset of a chunk's columns as separate Parquet fields."""

    id_column = "fragment_id"
    file_order = CHUNK_KEY

    def vector_names(self) -> list[str]:
        """Return the distinct vector names across all fragment schemas."""
        return list(
            dict.fromkeys(name for scan in self._scans() for name in vector_names(scan))
        )

    def fragments(self, columns: Collection[str]) -> DataFrame:
        """Return the fragments containing any of ``columns``, projected to those columns.

        Each part is projected before the union because appended parts may have different schemas,
        and Spark does not prune struct fields through such a union.
        """
        projected_scans, found_columns = [], set()
        for scan in self._scans():
            if names := [name for name in columns if name in vector_names(scan)]:
                vectors = struct(*(held(name).alias(name) for name in names))
                projected_scans.append(
                    filter_has_any_column(scan, names).withColumn("columns", vectors)
                )
                found_columns.update(names)
        require_columns(found_columns, columns, f"a read of {self.ledger.root}")
        return union_by_name(projected_scans)

    def chunks(self, columns: Columns, as_of: datetime | None = None) -> DataFrame:
        """Return a chunk DataFrame of the latest vectors, written before ``as_of`` if given."""
        fragments = self.fragments(columns)
        if as_of is not None:
            compacted_at = self.ledger.snapshot().notes.get("compacted_at")
            if compacted_at and _to_naive_utc(as_of) <= datetime.fromisoformat(
                compacted_at
            ):
                raise StoreError(
                    f"{self.ledger.root} has no history up to {compacted_at} UTC any more"
                )
            fragments = fragments.filter(
                col("written_at") < _to_timestamp_literal(as_of)
            )
        merged = merge_fragments(fragments, list(columns))
        return (
            with_element_types(merged, columns)
            if isinstance(columns, Mapping)
            else merged
        )

    def chunk_keys(self, columns: Collection[str]) -> DataFrame:
        """Return the chunk key of each fragment containing any of ``columns``."""
        return self.fragments(columns).select(*CHUNK_KEY)

    def compact(self) -> DataFrame:
        """Rewrite the store with one fragment per chunk and return the compacted fragments.

        Readers see the same vectors and versions before, during and after compaction. Superseded
        vectors are dropped, so an ``as_of`` read at or before the compaction time raises an error.
        """
        base = self.ledger.snapshot()
        if not base.version:
            raise StoreError(
                f"{self.ledger.root} is not a writable store; make one with copy_to"
            )
        compacted = compact_fragments(self.ledger.read(RECORDS, base))
        now = _to_naive_utc(datetime.now(UTC))
        empty_snapshot = Snapshot(base.version, notes={"compacted_at": now.isoformat()})
        return self._publish(
            empty_snapshot,
            compacted.withColumn("written_at", _to_timestamp_literal(now)),
            0,
            {},
        )
