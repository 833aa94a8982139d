"""Decode vectors stored as raw little-endian bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length, try_element_at, when

from eventloom.functions.values import typed_literal, make_struct
from eventloom.operators.columns import ValidationResult
from eventloom.schema import RECORD_KEY

# Bytes per element of each supported dtype.
ELEMENT_WIDTHS = {
    "bool": 1,
    "int8": 1,
    "int16": 2,
    "int32": 4,
    "int64": 8,
    "uint8": 1,
    "uint16": 2,
    "uint32": 4,
    "uint64": 8,
    "float32": 4,
    "float64": 8,
}


def decode_vectors(blobs: DataFrame) -> ValidationResult:
    """Decode blobs into typed long-format records, rejecting invalid ones with a ``reason``.

    ``blob_id`` is renamed to ``record_id``. Unsigned 64-bit values are reinterpreted as signed, so
    values of 2**63 and above become negative.
    """
    width = try_element_at(
        typed_literal(ELEMENT_WIDTHS, "map<string,bigint>"), col("dtype")
    )
    size_matches = octet_length("data").eqNullSafe(col("size") * width)
    reason = when(width.isNull(), "unsupported dtype").when(
        ~size_matches, "wrong byte count"
    )
    validated = blobs.withColumn("reason", reason)

    decode_udf = arrow_udf(
        _decode_mixed_dtypes, "ints array<bigint>, floats array<double>"
    )
    slots = col("slots")
    data = make_struct(
        size=col("size"), dtype=col("dtype"), ints=slots["ints"], floats=slots["floats"]
    )
    decoded = (
        validated.filter(col("reason").isNull())
        .withColumn("slots", decode_udf("dtype", "data"))
        .select(col("blob_id").alias("record_id"), *RECORD_KEY, data.alias("data"))
    )
    return ValidationResult(decoded, validated.filter(col("reason").isNotNull()))


def _decode_mixed_dtypes(dtypes: pa.Array, data: pa.Array) -> pa.Array:
    """Decode vectors in one batch per dtype, then restore the original row order."""
    row_indices, decoded = [], []
    for dtype in dtypes.unique().to_pylist():
        indices = pc.indices_nonzero(pc.equal(dtypes, dtype))
        row_indices.append(indices)
        decoded.append(_decode_single_dtype(dtype, data.take(indices)))
    return pa.concat_arrays(decoded).take(
        pc.sort_indices(pa.concat_arrays(row_indices))
    )


def _decode_single_dtype(dtype: str, data: pa.Array) -> pa.StructArray:
    source_dtype = np.dtype("uint8" if dtype == "bool" else dtype).newbyteorder("<")
    values = np.frombuffer(b"".join(data.to_pylist()), source_dtype)
    if dtype == "bool":
        values = values != 0
    lengths = pc.binary_length(data).to_numpy() // source_dtype.itemsize
    offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())

    slots = {
        "ints": pa.nulls(len(data), pa.list_(pa.int64())),
        "floats": pa.nulls(len(data), pa.list_(pa.float64())),
    }
    slot, target_dtype = (
        ("floats", np.float64) if source_dtype.kind == "f" else ("ints", np.int64)
    )
    with np.errstate(invalid="ignore"):
        slots[slot] = pa.ListArray.from_arrays(offsets, values.astype(target_dtype))
    return pa.StructArray.from_arrays(list(slots.values()), list(slots))
