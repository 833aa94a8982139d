"""Transaction log for atomic commits of Parquet tables.

Each new part of a table is written to its own directory. A versioned JSON file under ``_commits``
then lists the active parts, and readers use the latest commit. Readers therefore never see failed
writes or partial replacements, and no files are overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from eventloom.errors import StoreError
from eventloom.runtime import run_concurrently
from eventloom.session import WIDE_ROW_CONF, default_settings
from eventloom.sources.files import scan_files
from eventloom.sources.filesystem import Location

DEFAULT_COMPRESSION = "zstd"
MERGE_WIDTH = 8
_COMMIT_NAME = re.compile(r"(\d+)\.json")


@dataclass(frozen=True)
class Part:
    """A completed write: a directory under the ledger root, or an external path if ``linked``."""

    folder: str
    schema: str
    rows: int | None = None
    linked: bool = False
    details: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """The tables and metadata as of one commit. Version 0 is the state before any commit."""

    version: int = 0
    tables: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def parts(self, table: str) -> list[Part]:
        """Return a table's parts, oldest first."""
        return list(self.tables.get(table, ()))

    def emptied(self) -> Snapshot:
        """Return an empty snapshot at the same version, as the base for a full overwrite."""
        return Snapshot(self.version)


class Ledger:
    """Transaction log for the tables under one root directory. Supports one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._options = {"compression": DEFAULT_COMPRESSION, **(options or {})}
        self._seen_version = 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version``, defaulting to the latest."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot()
        commit_data = json.loads(self._commit_file(version).read_text())
        tables = {
            name: [Part(**part) for part in parts]
            for name, parts in commit_data["tables"].items()
        }
        return Snapshot(version, tables, commit_data["notes"])

    def commit(
        self,
        base: Snapshot,
        tables: Mapping[str, Sequence[Part]],
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Commit ``base`` with the given tables and notes replaced. Raise if ``base`` is stale."""
        snapshot = Snapshot(
            base.version + 1, {**base.tables, **tables}, {**base.notes, **(notes or {})}
        )
        if not self._commit_file(snapshot.version).create_text(
            json.dumps(asdict(snapshot))
        ):
            raise StoreError(
                f"another writer changed {self.root}; nothing was published"
            )
        return snapshot

    def write(
        self, df: DataFrame, table: str, partition_by: Sequence[str] = ()
    ) -> Part:
        """Write a new part. It is not visible to readers until committed."""
        folder = f"{re.sub(r'[^A-Za-z0-9]+', '_', table)[:64]}/{uuid.uuid4().hex}"
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.options(
            **self._options
        )
        with default_settings(df.sparkSession, WIDE_ROW_CONF):
            writer.parquet(
                f"{self.root}/{folder}", partitionBy=list(partition_by) or None
            )
        schema = df.drop(*partition_by).schema.toNullable().toDDL()
        return Part(folder, schema, observation.get["rows"])

    def write_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, list[Part]]:
        """Write one new part per table concurrently."""
        parts = run_concurrently(
            self.spark, lambda table: [self.write(dfs[table], table)], dfs
        )
        return dict(zip(dfs, parts))

    def append(self, snapshot: Snapshot, df: DataFrame, table: str) -> list[Part]:
        """Write additional rows and return all the table's parts, compacting small recent ones."""
        parts = [*snapshot.parts(table), self.write(df, table)]
        return compact_recent_parts(
            parts,
            lambda recent_parts: self.write(
                union_by_name(self.scans(recent_parts)), table
            ),
        )

    def path(self, part: Part) -> str:
        """Return the path to a part's files."""
        return part.folder if part.linked else f"{self.root}/{part.folder}"

    def scans(self, parts: Iterable[Part]) -> list[DataFrame]:
        """Read parts with their stored schemas, returning one DataFrame per distinct schema."""
        paths_by_schema: dict[str, list[str]] = {}
        for part in parts:
            paths_by_schema.setdefault(part.schema, []).append(self.path(part))
        return [
            scan_files(self.spark, paths, schema)
            for schema, paths in paths_by_schema.items()
        ]

    def read(self, table: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a full table as of ``snapshot``, defaulting to the latest."""
        parts = (snapshot or self.snapshot()).parts(table)
        if not parts:
            raise StoreError(f"no table '{table}' is published at {self.root}")
        return union_by_name(self.scans(parts))

    def unlisted_folders(self) -> list[str]:
        """List superseded and uncommitted part directories, safe to delete once no job uses them."""
        active_folders = {
            part.folder for parts in self.snapshot().tables.values() for part in parts
        }
        return [
            f"{self.root}/{table}/{name}"
            for table in Location(self.spark, self.root).names()
            for name in Location(self.spark, f"{self.root}/{table}").names()
            if re.fullmatch(r"[0-9a-f]{32}", name)
            and f"{table}/{name}" not in active_folders
        ]

    def _newest_version(self) -> int:
        """Return the latest commit version.

        A streaming job creates thousands of commits, so the directory is listed once and later
        calls only check for subsequent versions.
        """
        if not self._seen_version:
            filenames = Location(self.spark, f"{self.root}/_commits").names()
            versions = (
                int(match[1])
                for match in map(_COMMIT_NAME.fullmatch, filenames)
                if match
            )
            self._seen_version = max(versions, default=0)
        while self._commit_file(self._seen_version + 1).exists():
            self._seen_version += 1
        return self._seen_version

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:010d}.json")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compact_recent_parts(
    parts: Sequence[Part], merge_parts: Callable[[Sequence[Part]], Part]
) -> list[Part]:
    """Compact the most recent parts into one once ``MERGE_WIDTH`` of them are of comparable size.

    A part is only rewritten together with at least as many newer rows, so both the part count and
    the write amplification grow logarithmically with table size.
    """
    start, newer_row_count = len(parts), 0
    for index in reversed(range(len(parts))):
        if parts[index].rows <= newer_row_count:
            start = index
        newer_row_count += parts[index].rows
    if len(parts) - start < MERGE_WIDTH:
        return list(parts)
    return [*parts[:start], merge_parts(parts[start:])]
