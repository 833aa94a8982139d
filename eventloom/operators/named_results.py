"""Processors that return several results from one look at a chunk."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, when

from eventloom.functions.values import column, quote_identifier
from eventloom.operators.accumulators import merge_partials
from eventloom.operators.chunk_arrays import Chunk, Table
from eventloom.operators.objects import merge_objects
from eventloom.operators.processors import Processor


@dataclass(frozen=True)
class TableResult:
    """Rows of ``schema``, such as a histogram or cutflow. All but the ``keys`` is summed."""

    schema: str
    keys: Sequence[str] = ("dataset",)

    @property
    def column_type(self) -> str:
        """How one chunk's result is held until it is merged."""
        return f"array<struct<{self.schema}>>"

    def encode(self, table: Table) -> list[dict[str, Any]]:
        """One chunk's result as a value of ``column_type``."""
        columns = (np.ma.asarray(table[name]).tolist() for name in table)
        return [dict(zip(table, row)) for row in zip(*columns, strict=True)]

    def merge(self, partials: DataFrame, value: Column) -> DataFrame:
        """Add up all chunks' results."""
        rows = partials.select("dataset", inline(value))
        return merge_partials(
            rows, self.keys, [n for n in rows.columns[1:] if n not in self.keys]
        )


@dataclass(frozen=True)
class ObjectResult:
    """Any object with ``+=``, added up per dataset or else under a null one (see ``objects``)."""

    per_dataset: bool = True
    column_type = "binary"

    def encode(self, value: Any) -> bytes:
        """One chunk's result as a value of ``column_type``."""
        return cloudpickle.dumps(value)

    def merge(self, partials: DataFrame, value: Column) -> DataFrame:
        """Add up all chunks' results."""
        dataset = when(lit(self.per_dataset), col("dataset"))
        return merge_objects(
            partials.select(dataset.alias("dataset"), value.alias("pickled"))
        )


class MultiProcessor(Processor):
    """A processor with named ``results``, each of which is merged and saved by itself."""

    results: Mapping[str, TableResult | ObjectResult]

    @abstractmethod
    def process_all(self, chunk: Chunk) -> Mapping[str, Any]:
        """Return a table or an object under each name of ``results``."""

    @property
    def schema(self) -> str:
        """A chunk gives one row, with a column for each result."""
        return ", ".join(
            f"{quote_identifier(name)} {r.column_type}"
            for name, r in self.results.items()
        )

    def process(self, chunk: Chunk) -> Table:
        found = self.process_all(chunk)
        return {
            name: [result.encode(found[name])] for name, result in self.results.items()
        }

    def merge_all(self, partials: DataFrame) -> dict[str, DataFrame]:
        return {
            name: result.merge(partials, column(name))
            for name, result in self.results.items()
        }
