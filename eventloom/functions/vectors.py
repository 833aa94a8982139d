"""Expressions on vectors: arrays that hold one column's values for all events in a chunk."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    get,
    lit,
    rint,
    transform,
    when,
)

from eventloom.errors import SchemaError
from eventloom.functions.values import finite_or_null, is_finite, make_struct
from eventloom.schema import DTYPE_NAMES

FLOAT_TYPES = ("float", "double")
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def dtype_name(element_type: str) -> str:
    """Return the stored ``dtype`` name for a Spark element type."""
    if element_type not in DTYPE_NAMES:
        raise SchemaError(
            f"a vector cannot hold {element_type}; use one of {list(DTYPE_NAMES)}"
        )
    return DTYPE_NAMES[element_type]


def elementwise(func: Callable[..., Column], vectors: Sequence[Column]) -> Column:
    """Apply a scalar function element-wise to vectors of equal length."""
    names = [f"input{i}" for i in range(len(vectors))]
    zipped = arrays_zip(*(vector.alias(name) for vector, name in zip(vectors, names)))
    return transform(zipped, lambda row: func(*(row[name] for name in names)))


def count_where(vector: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy a predicate."""
    return array_size(F.filter(vector, lambda value: predicate(value)))


def count_finite(vector: Column) -> Column:
    """Count the elements that are not null, NaN or infinite."""
    return count_where(vector, is_finite)


def positions_where(vector: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based positions of the elements that satisfy a predicate."""
    return array_compact(
        transform(vector, lambda value, pos: when(predicate(value), pos))
    )


def take(vector: Column, positions: Column) -> Column:
    """Return the elements at the given positions, or null if the vector is null."""
    return when(vector.isNotNull(), transform(positions, lambda pos: get(vector, pos)))


def checksum_term(value: Column, pos: Column) -> Column:
    """Return the checksum contribution of the element at zero-based position ``pos``."""
    return coalesce(F.abs(finite_or_null(value)) * (pos + 1), lit(0.0))


def checksum(vector: Column) -> Column:
    """Sum the finite absolute values, weighted by one-based position to detect reordering."""
    return aggregate(transform(vector, checksum_term), lit(0.0), lambda acc, x: acc + x)


def to_long_envelope(
    vector: Column, element_type: str, dtype: Column | None = None
) -> Column:
    """Wrap a vector in the long-layout struct, whose ``ints`` field preserves 64-bit integers."""
    default_dtype = lit(dtype_name(element_type))
    ints, floats = (
        (lit(None), vector) if element_type in FLOAT_TYPES else (vector, lit(None))
    )
    return make_struct(
        size=array_size(vector),
        dtype=default_dtype if dtype is None else dtype,
        ints=ints.cast("array<bigint>"),
        floats=floats.cast("array<double>"),
    )


def get_vector_length(envelope: Column) -> Column:
    """Return the actual length of a long record's vector, ignoring its ``size`` field."""
    return coalesce(array_size(envelope["floats"]), array_size(envelope["ints"]))


def extract_typed_vector(envelope: Column, element_type: str = "double") -> Column:
    """Extract a long record's vector from ``floats`` or ``ints`` and cast it to ``element_type``.

    Integer-to-integer casts never go through a float. Values that the target integer type cannot
    represent exactly become null instead of being truncated or overflowing.
    """
    dtype_name(element_type)
    ints, floats = envelope["ints"], envelope["floats"]
    if element_type not in _INTEGER_BITS:
        return coalesce(
            *(field.cast(f"array<{element_type}>") for field in (floats, ints))
        )

    bound = 2.0 ** (_INTEGER_BITS[element_type] - 1)

    def cast_if_exact(value: Column) -> Column:
        is_representable = (rint(value) == value) & (value >= -bound) & (value < bound)
        return when(is_representable, value.try_cast(element_type))

    if element_type != "bigint":
        ints = transform(ints, lambda value: value.try_cast(element_type))
    return coalesce(transform(floats, cast_if_exact), ints)
