"""Scalar column expressions.

Measured quantities may be null, NaN or infinite, and Spark orders NaN above every number, so a
plain ``pt >= 450`` accepts a failed measurement. ``finite_or_null`` maps all three to null, which
fails every comparison and is ignored by aggregates.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    from_json,
    lit,
    struct,
    try_divide,
    when,
)

from eventloom.schema import WEIGHT

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, treating dots and spaces literally. Return a Column unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def alias_columns(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expr.alias(name) for name, expr in exprs.items()]


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given fields."""
    return struct(*alias_columns(fields))


def make_map(**entries: Column) -> Column:
    """Build a map column with the keyword names as string keys."""
    return create_map(
        *(arg for key, value in entries.items() for arg in (lit(key), value))
    )


def typed_literal(value: Any, ddl: str) -> Column:
    """Build a nested literal of type ``ddl``, sent to Spark as one JSON string at any size."""
    return from_json(lit(json.dumps(value)), ddl, {"mode": "FAILFAST"})


def as_double(value: ColumnOrName) -> Column:
    """Cast to double, the type used for all arithmetic in this package."""
    return column(value).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_double(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value as a double if it is finite, otherwise null."""
    return when(is_finite(value), as_double(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_finite(*values: ColumnOrName) -> Column:
    """Return true where all values are finite."""
    return all_of(is_finite(value) for value in values)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def in_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Test ``low <= value < high`` in a way that allows Parquet predicate pushdown. NaN fails."""
    return (column(value) >= low) & (column(value) < high)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(
        column(denominator) > 0, try_divide(column(numerator), column(denominator))
    )


def event_weight(value: ColumnOrName = WEIGHT) -> Column:
    """Return the stored event weight if finite, otherwise 1 (the weight of recorded data)."""
    return when(is_finite(value), as_double(value)).otherwise(1.0)
