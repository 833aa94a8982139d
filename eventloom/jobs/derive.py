"""Jobs that append derived columns to a store without rewriting its data, and view the result."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from eventloom.operators.chunk_arrays import Chunk, Table
from eventloom.operators.chunks import (
    derive_vector,
    expand_chunks,
    pack_chunks,
    validate_chunks,
    split_on_problem,
    version_of,
)
from eventloom.operators.columns import ValidationResult, derive_column
from eventloom.operators.fragments import (
    CREATED,
    REFRESHED,
    refresh_action,
    to_fragments,
)
from eventloom.operators.processors import map_chunks
from eventloom.runtime import checkpoint, checkpoint_with_metrics
from eventloom.schema import CHUNK_KEY, EVENT_KEY
from eventloom.sources.event_store import EventStore
from eventloom.sources.vector_stores import FragmentStore


@dataclass(frozen=True)
class Derivation:
    """A derived column computed per event by ``formula`` from ``inputs``, in any storage layout."""

    name: str
    inputs: Sequence[str]
    formula: Callable[..., Column]

    @property
    def names(self) -> list[str]:
        """Output column names."""
        return [self.name]

    def vectors(self, chunks: DataFrame, strict: bool = True) -> DataFrame:
        """Return chunks with only the derived column, plus ``problem`` unless ``strict``."""
        return derive_vector(chunks, self.name, self.inputs, self.formula, strict)

    def events(self, df: DataFrame) -> DataFrame:
        """Return the events with the input columns replaced by the derived column."""
        derived_df = derive_column(df, self.name, self.inputs, self.formula)
        return derived_df.drop(*set(self.inputs) - {self.name})


@dataclass(frozen=True)
class ChunkDerivation:
    """Derived columns, declared in ``schema``, computed per chunk from ``inputs`` with NumPy."""

    schema: str
    inputs: Sequence[str]
    function: Callable[[Chunk], Table]

    @property
    def names(self) -> list[str]:
        """Output column names."""
        return StructType.fromDDL(self.schema).names

    def vectors(self, chunks: DataFrame, strict: bool = True) -> DataFrame:
        """Return chunks with only the derived columns, plus ``problem`` unless ``strict``."""
        return map_chunks(chunks, self.function, self.schema, None, self.inputs, strict)

    def events(self, df: DataFrame) -> DataFrame:
        """Return the indexed events with the input columns replaced by the derived columns."""
        input_types = {name: dtype for name, dtype in df.dtypes if name in self.inputs}
        return expand_chunks(self.vectors(pack_chunks(df, input_types)))


def derive_events(
    store: EventStore,
    derivation: Derivation | ChunkDerivation,
    datasets: Collection[str] | None = None,
) -> int:
    """Append derived columns for all or selected datasets and return the new store version."""
    return store.append_columns(
        derivation.events(store.scan(derivation.inputs, datasets))
    )


def derive_new_events(
    store: EventStore, derivation: Derivation | ChunkDerivation
) -> int | None:
    """Derive columns incrementally, reading only the events not covered by an earlier append.

    Returns the new store version, or None if there is nothing to derive.
    """
    backlog = store.backlog(derivation.names)
    if not backlog.events and set(derivation.names) <= set(store.column_names()):
        return None
    input_df = store.scan(derivation.inputs, backlog=backlog)
    return store.append_columns(derivation.events(input_df), backlog)


def derive_fragments(
    store: FragmentStore, derivation: Derivation | ChunkDerivation, strict: bool = False
) -> DataFrame:
    """Append derived columns to every chunk of a fragment store and return the new fragments.

    Chunks with missing or misaligned inputs are skipped and recorded in the store's
    ``rejected_chunks``. With ``strict``, they fail the job and nothing is appended. A single read
    of the inputs produces both the derived and the rejected chunks.
    """
    outcomes = derivation.vectors(store.chunks(derivation.inputs), strict=False)
    derived_df, rejected_df = split_on_problem(checkpoint(outcomes), strict)
    return store.append(to_fragments(derived_df), rejected_chunks=rejected_df)


def refresh_fragments(store: FragmentStore, derivation: Derivation) -> DataFrame:
    """Derive the column only for chunks where it is missing or older than one of its inputs.

    Returns the ``action`` for every chunk that has an input or the derived column. Actions are
    determined from IDs and lengths, so only chunks that need an update are assembled.
    """
    column_exists = derivation.name in store.vector_names()
    names = (
        [*derivation.inputs, derivation.name] if column_exists else derivation.inputs
    )
    version = version_of(derivation.name) if column_exists else lit(None).cast("long")
    action = refresh_action(version, derivation.inputs).alias("action")
    needs_update = col("action").isin(CREATED, REFRESHED)
    actions = checkpoint_with_metrics(
        store.chunks(names).select(*CHUNK_KEY, action), due=count_if(needs_update)
    )
    if actions.metrics["due"]:
        stale_keys = actions.join_side(actions.frame.filter(needs_update))
        stale_chunks = store.chunks(derivation.inputs).join(
            stale_keys, list(CHUNK_KEY), "left_semi"
        )
        store.append(to_fragments(derivation.vectors(stale_chunks)))
    return actions.frame


def view_events(
    store: FragmentStore, schema: str, strict: bool = False
) -> ValidationResult:
    """Explode the latest vectors into event rows with the event key and the ``schema`` columns."""
    value_schema = StructType.fromDDL(schema)
    valid_df, rejected_df = validate_chunks(
        store.chunks(value_schema.names), strict=strict
    )
    events = expand_chunks(valid_df)
    key_schema = events.select(*EVENT_KEY).schema
    return ValidationResult(
        events.to(StructType([*key_schema, *value_schema])), rejected_df
    )
