"""Convert between Arrow batches and the chunks of NumPy arrays passed to user code in a task."""

from __future__ import annotations

import itertools
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from eventloom.functions.batches import group_indices_by_label
from eventloom.schema import CHUNK_KEY

Table = Mapping[str, ArrayLike]


@dataclass(frozen=True)
class Chunk:
    """A complete chunk. ``chunk[name]`` is a NumPy array with one value per event, in event order.

    Nulls are NaN in float columns and masked in other columns. Missing columns are omitted.
    """

    dataset: str
    chunkindex: int | None
    columns: Mapping[str, np.ndarray]
    side_input: Any = None
    nulls: Mapping[str, np.ndarray] = field(default_factory=dict)

    @property
    def size(self) -> int:
        """The number of events."""
        return len(next(iter(self.columns.values()), ()))

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def __contains__(self, name: str) -> bool:
        return name in self.columns

    def get(self, name: str, fill_value: float = np.nan) -> np.ndarray:
        """Return the column, or ``fill_value`` for every event if the column is missing."""
        return (
            self.columns[name]
            if name in self.columns
            else np.full(self.size, fill_value)
        )

    def is_null(self, name: str) -> np.ndarray:
        """Return the column's null mask, which distinguishes nulls from NaN values."""
        return (
            self.nulls[name]
            if name in self.nulls
            else np.full(self.size, name not in self)
        )


def iter_chunks(batch: pa.RecordBatch, side_input: Any) -> Iterator[Chunk]:
    """Yield one chunk per row, converting each column once per batch and slicing the result."""
    struct = batch["columns"]
    vectors = {
        child.name: _FlattenedColumn(array)
        for child, array in zip(struct.type, struct.flatten())
    }
    for row, key in enumerate(zip(*(batch[name].to_pylist() for name in CHUNK_KEY))):
        columns, nulls = {}, {}
        for name, vector in vectors.items():
            if span := vector.spans[row]:
                columns[name] = vector.values[span]
                if vector.nulls is not None and vector.nulls[span].any():
                    nulls[name] = vector.nulls[span]
                    if columns[name].dtype.kind != "f":
                        columns[name] = np.ma.masked_array(columns[name], nulls[name])
        yield Chunk(*key, columns, side_input, nulls)


def iter_chunks_from_records(
    batches: Iterable[pa.RecordBatch], column_names: Collection[str], side_input: Any
) -> Iterator[Chunk]:
    """Merge consecutive rows into chunks; a row's ``columns`` holds its ``column_name`` vector."""

    def merge_columns(
        key: tuple[str, int], records: Iterable[tuple[str, Chunk]]
    ) -> Chunk:
        parts_by_name = dict(records)
        parts = [
            (name, parts_by_name[name])
            for name in column_names
            if name in parts_by_name
        ]
        columns = {
            name: values for name, part in parts for values in part.columns.values()
        }
        nulls = {name: mask for name, part in parts for mask in part.nulls.values()}
        return Chunk(*key, columns, side_input, nulls)

    rows = itertools.chain.from_iterable(
        zip(batch["column_name"].to_pylist(), iter_chunks(batch, None))
        for batch in batches
    )
    by_chunk = itertools.groupby(rows, lambda row: (row[1].dataset, row[1].chunkindex))
    return itertools.starmap(merge_columns, by_chunk)


class _FlattenedColumn:
    """One column of a batch of chunks, stored as a flat array with one slice per chunk."""

    def __init__(self, list_array: pa.ListArray) -> None:
        offsets = list_array.offsets.to_numpy()
        # On a sliced ListArray, ``values`` still covers the whole batch.
        values = list_array.values[offsets[0] : offsets[-1]]
        self.nulls = None
        if values.null_count:
            self.nulls = values.is_null().to_numpy(zero_copy_only=False, writable=True)
            if not pa.types.is_floating(values.type):
                values = values.fill_null(pa.scalar(0).cast(values.type))
        self.values = values.to_numpy(zero_copy_only=False, writable=True)
        relative_offsets = (offsets - offsets[0]).tolist()
        ranges = zip(
            itertools.pairwise(relative_offsets), list_array.is_valid().to_pylist()
        )
        self.spans = [
            slice(*bounds) if is_valid else None for bounds, is_valid in ranges
        ]


def tables_to_list_array(
    tables: Iterable[Table | None], fields: Sequence[pa.Field]
) -> pa.ListArray:
    empty_array = pa.array([], pa.struct(fields))
    struct_arrays = [empty_array]
    for table in tables:
        if table is None:
            struct_arrays.append(empty_array)
        else:
            arrays = [
                pa.array(table[out_field.name], out_field.type) for out_field in fields
            ]
            struct_arrays.append(pa.StructArray.from_arrays(arrays, fields=fields))
    offsets = pa.array(np.cumsum([len(rows) for rows in struct_arrays]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(struct_arrays))


def events_as_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Group a batch of events (``dataset`` column first) into one unindexed chunk per dataset."""
    datasets, group_indices = zip(*group_indices_by_label(batch["dataset"]))
    grouped = batch.drop_columns("dataset").take(np.concatenate(group_indices))
    offsets = pa.array(np.cumsum([0, *map(len, group_indices)]), pa.int32())
    vectors = [pa.ListArray.from_arrays(offsets, values) for values in grouped.columns]
    return pa.record_batch(
        {
            "dataset": pa.array(datasets, pa.string()),
            "chunkindex": pa.nulls(len(datasets)),
            "columns": pa.StructArray.from_arrays(vectors, grouped.column_names),
        }
    )
