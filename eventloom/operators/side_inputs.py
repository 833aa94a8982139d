"""Load a processor's side inputs once per job."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from eventloom.errors import InputError, TooLargeError
from eventloom.operators.corrections import load_corrections
from eventloom.operators.processors import Processor
from eventloom.runtime import checkpoint_with_metrics


def load_side_inputs(
    processor: Processor,
    corrections: DataFrame | None,
    available_inputs: Mapping[str, Any],
) -> dict[str, Any]:
    """Load only the corrections and side inputs that the processor declares, keyed by name.

    Raises ``InputError`` if any are missing. DataFrames are collected as Arrow tables, with no
    guaranteed row order.
    """
    missing = [name for name in processor.side_inputs if name not in available_inputs]
    if corrections is None:
        missing += processor.corrections
    if missing:
        raise InputError(
            f"the processor needs side inputs that are missing: {', '.join(missing)}"
        )
    loaded = (
        load_corrections(corrections, processor.corrections)
        if processor.corrections
        else {}
    )
    for name in processor.side_inputs:
        value = available_inputs[name]
        loaded[name] = (
            _collect_as_arrow(name, value) if isinstance(value, DataFrame) else value
        )
    return loaded


def _collect_as_arrow(name: str, df: DataFrame) -> pa.Table:
    checkpointed = checkpoint_with_metrics(df)
    if not checkpointed.is_small:
        raise TooLargeError(
            f"the side input '{name}' has {checkpointed.bytes} bytes; join it instead"
        )
    return checkpointed.frame.toArrow()
