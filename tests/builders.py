"""Test helpers for building long records and fragments."""

from __future__ import annotations

from datetime import datetime

from eventloom.schema import build_fragments_schema

SAMPLE_FRAGMENTS_SCHEMA = build_fragments_schema(
    {"a": "float", "b": "int", "total": "float"}
)


def make_long_record(
    record_id: int, chunk_index: int, column_name: str, values: list, dataset: str = "d"
) -> tuple:
    """Build a record with ``values`` in ``floats`` if the first is a float, else in ``ints``."""
    if values and isinstance(values[0], float):
        data = (len(values), "float64", None, values)
    else:
        data = (len(values), "int64", values, None)
    return record_id, dataset, chunk_index, column_name, data, None


def fragment(
    fragment_id: int,
    chunk_index: int,
    written_at: datetime | None = None,
    **vectors: list,
) -> tuple:
    """Build a fragment row for dataset ``d`` that matches ``SAMPLE_FRAGMENTS_SCHEMA``."""
    columns = {
        name: (len(values), "int32" if name == "b" else "float32", values)
        for name, values in vectors.items()
    }
    return fragment_id, "d", chunk_index, columns, written_at


def get_parquet_mtimes(directory) -> dict:
    """Map each Parquet file under ``directory`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
