"""The fragment layout: each record stores a subset of a chunk's vectors as fields of ``columns``.

A column is added or updated by appending a fragment. Each vector is read from the fragment with
the highest ``fragment_id`` that contains it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    when,
)

from eventloom.functions.values import any_of, make_map, quote_identifier, make_struct
from eventloom.functions.vectors import dtype_name
from eventloom.operators.chunks import (
    element_types,
    vector_size,
    get_vector,
    version_of,
)
from eventloom.operators.columns import require_columns
from eventloom.schema import CHUNK_KEY

BLOCKED = "blocked"
CREATED = "created"
REFRESHED = "refreshed"
KEPT = "kept"


def vector_names(fragments: DataFrame) -> list[str]:
    """Return the vector names in the fragment schema."""
    return fragments.schema["columns"].dataType.names


def held(name: str) -> Column:
    """Return a fragment's ``size``, ``dtype`` and ``data`` for a vector, or null if absent."""
    return col(f"columns.{quote_identifier(name)}")


def filter_has_any_column(fragments: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the full fragments that contain any named vector. Unknown names match nothing."""
    available = vector_names(fragments)
    return fragments.filter(
        any_of(held(name).isNotNull() for name in names if name in available)
    )


def merge_fragments(
    fragments: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Merge each chunk's fragments into a chunk frame with the latest version of each vector.

    Map-side aggregation keeps one vector per name, regardless of how often a chunk was written.
    ``holders`` counts the fragments that contained each vector. Also supports streaming input.
    """
    names = vector_names(fragments) if names is None else names
    require_columns(vector_names(fragments), names, "merging fragments")

    def get_metadata(field: str, name: str, default: Column) -> Column:
        """Return the metadata that compaction saved for a vector, falling back to ``default``."""
        is_saved = (
            field in fragments.columns
            and name in fragments.schema[field].dataType.names
        )
        value = coalesce(col(field)[name], default) if is_saved else default
        return when(held(name).isNotNull(), value)

    versions = {
        name: get_metadata("versions", name, col("fragment_id")) for name in names
    }
    counts = {
        name: coalesce(get_metadata("holders", name, lit(1)), lit(0)) for name in names
    }
    sizes = {
        name: max_by(array_size(held(name)["data"]), versions[name]) for name in names
    }

    def aggregate_vectors(aggregate: Callable[[str], Column]) -> Column:
        return struct(*(aggregate(name).alias(name) for name in names))

    return fragments.groupBy(*CHUNK_KEY).agg(
        aggregate_vectors(lambda n: max_by(held(n)["data"], versions[n])).alias(
            "columns"
        ),
        make_map(**sizes).alias("sizes"),
        aggregate_vectors(lambda n: max_by(held(n)["dtype"], versions[n])).alias(
            "dtypes"
        ),
        aggregate_vectors(lambda n: F.max(versions[n])).alias("versions"),
        aggregate_vectors(lambda n: F.sum(counts[n])).alias("holders"),
    )


def to_fragments(chunks: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert each chunk to one fragment with actual vector sizes, plus ``extra_columns``."""
    envelopes = []
    for name, element_type in element_types(chunks).items():
        has_dtypes = "dtypes" in chunks.columns
        dtype = col("dtypes")[name] if has_dtypes else lit(dtype_name(element_type))
        envelope = make_struct(
            size=vector_size(name), dtype=dtype, data=get_vector(name)
        )
        envelopes.append(when(get_vector(name).isNotNull(), envelope).alias(name))
    return chunks.select(
        *CHUNK_KEY, struct(*envelopes).alias("columns"), *extra_columns
    )


def compact_fragments(fragments: DataFrame) -> DataFrame:
    """Compact each chunk's fragments into one equivalent fragment with the latest fragment ID.

    ``versions`` and ``holders`` preserve each vector's source fragment ID and fragment count.
    """
    chunks = merge_fragments(filter_has_any_column(fragments, vector_names(fragments)))
    latest_id = array_max(array("versions.*")).alias("fragment_id")
    return to_fragments(chunks, latest_id, "versions", "holders")


def inputs_ready(inputs: Sequence[str]) -> Column:
    """Return whether a merged chunk has all input vectors, with matching lengths."""
    mismatches = (
        ~vector_size(name).eqNullSafe(vector_size(inputs[0])) for name in inputs[1:]
    )
    return vector_size(inputs[0]).isNotNull() & ~any_of(mismatches)


def refresh_action(derived_version: Column, inputs: Sequence[str]) -> Column:
    """Classify a merged chunk's derived vector as blocked, created, refreshed or kept."""
    return (
        when(~inputs_ready(inputs), BLOCKED)
        .when(derived_version.isNull(), CREATED)
        .when(any_of(derived_version < version_of(name) for name in inputs), REFRESHED)
        .otherwise(KEPT)
    )
