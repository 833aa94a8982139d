"""Operators for selecting, flattening and deriving columns, and conforming them to a schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    raise_error,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from eventloom.errors import SchemaError
from eventloom.functions.values import column

_NESTED_TYPES = (ArrayType, MapType, StructType)
_Extractor = Callable[[Column], Column]


class ValidationResult(NamedTuple):
    """The rows that passed validation, and a report of those that failed."""

    accepted: DataFrame
    rejected: DataFrame


def require_columns(
    available: Iterable[str], required: Iterable[str], context: str
) -> None:
    """Fail before any job starts if a required column is missing. ``context`` labels the error."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise SchemaError(f"{context} needs unknown columns: {', '.join(missing)}")


def require_distinct_names(names: Iterable[str]) -> None:
    """Fail on duplicate names. The check is case-insensitive, like Spark's column resolution."""
    duplicates = sorted(
        name for name, n in Counter(map(str.lower, names)).items() if n > 1
    )
    if duplicates:
        raise SchemaError(f"column names clash: {', '.join(duplicates)}")


def fail_where(frame: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Fail the job on the first row that matches ``condition``.

    The check is a filter, so it runs even if the caller only counts the rows.
    """
    return frame.filter(when(condition, raise_error(message)).otherwise(True))


def select_flat_columns(frame: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop array, map and struct columns, returning the result and the dropped column names."""
    nested = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, _NESTED_TYPES)
    ]
    return frame.drop(*nested), nested


def timestamps_to_micros(frame: DataFrame) -> DataFrame:
    """Convert timestamps to Unix epoch microseconds, independent of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    converters = {
        "timestamp": unix_micros,
        "timestamp_ntz": lambda ts: (
            (ts - epoch).cast("decimal(20, 6)") * 10**6
        ).cast("long"),
    }
    return frame.withColumns(
        {n: converters[t](column(n)) for n, t in frame.dtypes if t in converters}
    )


def unsigned_to_signed(frame: DataFrame) -> DataFrame:
    """Reinterpret uint64 columns, which Spark reads as decimals, as bigints with the same bits."""
    sign_bit, modulus = (lit(Decimal(2**bits)) for bits in (63, 64))
    unsigned = {
        f.name: column(f.name) for f in frame.schema if f.dataType == DecimalType(20, 0)
    }
    return frame.withColumns(
        {
            n: when(x >= sign_bit, x - modulus).otherwise(x).cast("long")
            for n, x in unsigned.items()
        }
    )


def expand_struct(frame: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the fields of a struct as top-level columns."""
    fields = frame.schema[name].dataType.names
    require_distinct_names([*keep, *fields])
    return frame.select(*map(column, keep), *(column(name)[f].alias(f) for f in fields))


def flatten_nested(frame: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten each leaf field into a column named after its path, preserving the row count.

    An array of structs becomes one array per leaf. Maps and nested arrays are treated as leaves.
    """
    leaves = [
        (separator.join((field.name, *path)), extract(column(field.name)))
        for field in frame.schema
        for path, extract in _iter_leaf_fields(field.dataType)
    ]
    require_distinct_names(name for name, _ in leaves)
    return frame.select(*(leaf.alias(name) for name, leaf in leaves))


def _iter_leaf_fields(
    data_type: DataType,
) -> Iterator[tuple[tuple[str, ...], _Extractor]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            for path, extract in _iter_leaf_fields(field.dataType):
                yield (field.name, *path), _field_extractor(field.name, extract)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        for path, extract in _iter_leaf_fields(data_type.elementType):
            yield path, _array_extractor(extract)
    else:
        yield (), lambda value: value


def _field_extractor(name: str, extract: _Extractor) -> _Extractor:
    return lambda struct: extract(struct[name])


def _array_extractor(extract: _Extractor) -> _Extractor:
    return lambda elements: transform(elements, extract)


def derive_column(
    events: DataFrame, name: str, inputs: Sequence[str], formula: Callable[..., Column]
) -> DataFrame:
    """Add a column computed by applying ``formula`` to each event's ``inputs``."""
    require_columns(events.columns, inputs, f"the formula of {name}")
    return events.withColumn(name, formula(*map(column, inputs)))


def conform_schema(frame: DataFrame, schema: str | StructType) -> ValidationResult:
    """Select, reorder and cast columns to match ``schema``.

    A row is rejected if a value cannot be cast or is null in a ``NOT NULL`` column. Rejected rows
    keep their original values and list the invalid columns in ``unfit_columns``.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    require_columns(frame.columns, target_schema.names, "the declared schema")
    output_columns, violations = [], []
    for field in target_schema:
        original = column(field.name)
        converted = original.try_cast(field.dataType)
        is_invalid = (
            converted.isNull() & original.isNotNull()
            if field.nullable
            else converted.isNull()
        )
        violations.append(when(is_invalid, field.name))
        output_columns.append(_with_nullability(converted, field).alias(field.name))

    is_valid_row = coalesce(*violations).isNull()
    invalid_columns = array_compact(array(*violations)).alias("unfit_columns")
    return ValidationResult(
        frame.filter(is_valid_row).select(*output_columns),
        frame.filter(~is_valid_row).select(
            *map(column, target_schema.names), invalid_columns
        ),
    )


def _with_nullability(value: Column, field: StructField) -> Column:
    """Mark the column ``NOT NULL`` by coalescing with a default that accepted rows never use."""
    has_default = isinstance(field.dataType, (NumericType, StringType, BooleanType))
    if field.nullable or not has_default:
        return value
    return coalesce(value, lit(0).cast(field.dataType))
