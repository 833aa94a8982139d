"""Arrow helpers that keep the memory usage of a Python task bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 4 << 20
# Estimated Python object overhead per row, excluding string and binary values.
_ROW_BYTES = 512

Rows = Iterator[Mapping[str, Any]]


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Apply a generator function to each partition's rows, buffering a few megabytes at a time."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(func(_rows(batches)), output_schema)

    return df.mapInArrow(process_partition, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield from batch.slice(start, step).to_pylist()


def _rows_to_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + sum(
            len(v) for v in row.values() if isinstance(v, (str, bytes))
        )
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def utf8_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_ranges_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group whole items, delimited by ``offsets``, into index ranges of about ``size`` each."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` column holds at most about ``size`` bytes."""
    for batch in batches:
        for start, end in split_ranges_by_size(utf8_view(batch["text"])[1], size):
            yield batch.slice(start, end - start)


def encode_by_word(
    texts: pa.Array,
    mark_word_starts: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> Iterator[tuple[int, pa.ListArray]]:
    """Tokenise texts, encoding each distinct word once. Yields (start row, token ids) per slice.

    ``mark_word_starts`` returns a mask of the byte boundaries that no token can span, so that
    concatenating the words' token ids gives exactly the token ids of the whole text.
    """
    data, offsets = utf8_view(texts)
    is_boundary = np.append(mark_word_starts(data), True)
    # A boundary on a text's last byte may depend on the first byte of the next text, so clear it.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    first_word = np.searchsorted(boundaries, offsets.astype(np.int32))
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    words = words.dictionary_encode()
    del is_boundary, boundaries

    ids_by_word = encode_words(words.dictionary)
    for start, end in split_ranges_by_size(offsets, SLICE_BYTES):
        token_ids = ids_by_word.take(words.indices[first_word[start] : first_word[end]])
        text_offsets = token_ids.offsets.take(
            first_word[start : end + 1] - first_word[start]
        )
        yield start, pa.ListArray.from_arrays(text_offsets, token_ids.values)
