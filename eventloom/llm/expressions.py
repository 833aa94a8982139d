"""Shared column expressions for text operators that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from eventloom.functions.values import ColumnOrName, column, make_struct

# Words are delimited by these six whitespace characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column(text), lit("")))


def document_key() -> Column:
    """Build a join key that distinguishes rows even when ``doc_id`` is null or duplicated.

    Keys sort by id, with nulls last.
    """
    doc_id = col("doc_id").cast("long")
    return make_struct(no_id=doc_id.isNull(), doc_id=doc_id, text_hash=xxhash64("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for each element of each higher-order function in ``body``.
    """
    return transform(array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in about log n passes, doubling the stride on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda initial: aggregate(
            indices(ceil(log2(size(initial))).cast("int")), initial, scan_step
        ),
    )
