"""Helpers for functions that run inside tasks, on one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

from eventloom.session import SMALL_BATCH_BYTES


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SMALL_BATCH_BYTES``, or of one row if that is more."""
    for batch in batches:
        step = max(
            1,
            batch.num_rows * SMALL_BATCH_BYTES // max(batch.get_total_buffer_size(), 1),
        )
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Float columns as the rows of a matrix, with NaN for null."""
    return np.stack([values.to_numpy(zero_copy_only=False) for values in columns])


def group_indices_by_label(labels: pa.Array) -> Iterator[tuple[Any, np.ndarray]]:
    """Each distinct label with the numbers of its rows."""
    encoded = labels.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    return zip(encoded.dictionary.to_pylist(), groups)
