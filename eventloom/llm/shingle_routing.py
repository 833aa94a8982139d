"""Partition shingle sets across many small indexes without missing any similar pair.

A single R-tree cannot hold a corpus, and no tree prunes well in hundreds of dimensions. Each set is
therefore indexed in one *cell* and probes only the cells that pass the prefix filter: with shingles
ordered from rare to common, two similar sets must share one of their first few.

Shingles are ordered by *signature*: their document frequency, then the first set containing them.
All shingles of a shared passage have the same signature, so a set reduces to a few weighted
signatures. A set with too little overlap with the rest of the corpus is not indexed at all.

A large near-duplicate cluster spans many cells, and each of its sets would probe them all. When
only connected components are needed, a *trial* pass first links the cluster in linear time, so its
sets can skip each other. All other pairs are still searched, so the trial affects only performance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from eventloom.llm.batches import arrow_schema, split_text_batches
from eventloom.llm.expressions import indices
from eventloom.llm.groups import ROWS_PER_SALT, join_groups_with_salting
from eventloom.llm.shingles import find_run_starts, compute_shingle_sets
from eventloom.runtime import checkpoint, checkpoint_with_metrics

POSTINGS_PER_BUCKET = 1 << 20
SHINGLES_PER_CELL = 1 << 20
SETS_PER_CELL = 1024
# In the trial pass, one in this many sets is also assigned to a second tile to link the two tiles.
SETS_PER_ENVOY = 8
# Sentinel component id for sets not known to be in a large component. Never a valid node id.
_UNKNOWN = -1
_SIGNATURE = ("frequency", "marker")

# High-frequency shingles would skew their buckets, so they are pre-aggregated from the batches in
# which they recur. All other shingles are counted per bucket.
MIN_SETS_IN_BATCH = 4
MIN_COMMON_SETS = 256
MAX_COMMON_SHINGLES = 1 << 20

RECURRING = "array<struct<shingle: bigint, frequency: bigint, marker: bigint>>"
_POSTINGS = "is_common boolean, bucket bigint, nodes binary, tokens binary"
_SIGNATURES = "node bigint, frequency bigint, marker bigint, weight bigint"


@dataclass(frozen=True)
class CommonShingles:
    """The signatures of at most ``MAX_COMMON_SHINGLES`` shingles, sorted by shingle."""

    shingle: np.ndarray
    frequency: np.ndarray
    marker: np.ndarray


def find_recurring_shingles(
    sets: Sequence[np.ndarray], markers: np.ndarray
) -> pa.StructArray:
    """Return shingles in at least ``MIN_SETS_IN_BATCH`` sets, with frequency and minimum marker."""
    shingles = np.concatenate(sets).view(np.int64)
    sorted_shingles = np.sort(shingles)
    starts = find_run_starts(sorted_shingles)
    counts = np.diff(starts, append=len(sorted_shingles))
    is_recurring = counts >= MIN_SETS_IN_BATCH
    recurring = sorted_shingles[starts[is_recurring]]

    table_indices, matched_rows = _search_sorted_hashes(recurring, shingles)
    min_markers = np.full(len(recurring), np.iinfo(np.int64).max)
    np.minimum.at(
        min_markers,
        table_indices,
        np.repeat(markers, [len(tokens) for tokens in sets])[matched_rows],
    )
    return pa.StructArray.from_arrays(
        [recurring, counts[is_recurring], min_markers],
        ["shingle", "frequency", "marker"],
    )


def collect_common_shingles(
    recurring: DataFrame, total_shingles: int
) -> CommonShingles:
    """Aggregate ``find_recurring_shingles`` results and collect those above a frequency cutoff."""
    min_frequency = max(MIN_COMMON_SETS, total_shingles / MAX_COMMON_SHINGLES)
    table = (
        recurring.groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"), F.min("marker").alias("marker"))
        .filter(col("frequency") >= min_frequency)
        .toArrow()
        .sort_by("shingle")
    )
    return CommonShingles(*(values.to_numpy() for values in table.columns))


def count_shared_signatures(
    texts: DataFrame, width: int, total_shingles: int, common_shingles: CommonShingles
) -> DataFrame:
    """Count the shingles of ``text`` per ``node`` and signature.

    Shingles unique to one set are excluded. Shingles are packed as 32-bit values within each bucket
    for the shuffle. A collision makes two shingles appear shared, which can only add candidates.
    """
    sc = texts.sparkSession.sparkContext
    n_buckets = max(sc.defaultParallelism, total_shingles // POSTINGS_PER_BUCKET)
    common_broadcast = sc.broadcast(vars(common_shingles))
    postings_schema = arrow_schema(_POSTINGS)
    signatures_schema = arrow_schema(_SIGNATURES)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            shingles = np.concatenate(sets).view(np.int64)
            nodes = np.repeat(
                batch["node"].to_numpy(), [len(tokens) for tokens in sets]
            )
            table_indices, common_rows = _search_sorted_hashes(
                common_broadcast.value["shingle"], shingles
            )
            yield _pack_postings(
                True,
                nodes[common_rows] % n_buckets,
                nodes[common_rows],
                table_indices,
                postings_schema,
            )
            nodes = np.delete(nodes, common_rows)
            shingles = np.delete(shingles, common_rows)
            yield _pack_postings(
                False, (shingles >> 32) % n_buckets, nodes, shingles, postings_schema
            )

    def count_signatures(postings: pa.Table) -> pa.Table:
        nodes = np.frombuffer(b"".join(postings["nodes"].to_pylist()), np.int64)
        tokens = np.frombuffer(b"".join(postings["tokens"].to_pylist()), np.uint32)
        if postings["is_common"][0].as_py():
            node_signatures = (
                nodes,
                common_broadcast.value["frequency"][tokens],
                common_broadcast.value["marker"][tokens],
            )
        else:
            node_signatures = _compute_signatures(nodes, tokens)
        return pa.Table.from_arrays(
            _count_distinct_rows(*node_signatures), schema=signatures_schema
        )

    postings = texts.mapInArrow(emit_postings, _POSTINGS)
    return postings.groupBy("is_common", "bucket").applyInArrow(
        count_signatures, _SIGNATURES
    )


def assign_trial_tiles(prefixes: DataFrame) -> DataFrame | None:
    """Split oversized groups into bounded tiles for the trial pass; return None if there are none.

    Returns rows like those of ``assign_tiles``, with each set in one or two tiles.
    """
    sets = prefixes.groupBy("node", "n_shingles").agg(F.min("marker").alias("anchor"))
    oversized_groups = checkpoint_with_metrics(_crowds(sets, "anchor"))
    if not oversized_groups.rows:
        return None
    n_shards = col("shares")
    primary = pmod(xxhash64("node"), n_shards)
    secondary = pmod(F.hash("node"), n_shards * SETS_PER_ENVOY)
    shard_ids = when(
        (secondary < n_shards) & (secondary != primary), array(primary, secondary)
    ).otherwise(array(primary))
    return (
        join_groups_with_salting(
            sets, oversized_groups.frame, ["anchor"], "members", spread_by="node"
        )
        .filter(n_shards.isNotNull())
        .withColumn("share", explode(shard_ids))
        .withColumn("is_indexed", explode(lit([True, False])))
        .select("node", struct("anchor", "share").alias("tile"), "is_indexed")
    )


def assign_tiles(prefixes: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Return ``node``, ``tile`` and ``is_indexed``; a tile is a bounded unit of work for one task.

    For any two similar sets, exactly one tile has the smaller on the index side and the larger on
    the probe side. Pairs already connected in ``roots`` (``connected_components``) may be skipped.
    """
    prefixes = _with_components(prefixes, roots)
    indexed = prefixes.filter("is_indexed")
    # Co-locate sets with the same anchor: they overlap, so the same sets tend to probe them.
    node_cells = indexed.groupBy("node", "n_shingles").agg(
        F.min(struct("marker", "component")).alias("anchor")
    )
    node_cells = checkpoint(
        _assign_shards(node_cells, "anchor").select(
            "node", struct("anchor", "share").alias("cell")
        )
    )

    directory = (
        indexed.join(node_cells, "node")
        .select(*_SIGNATURE, "component", "cell")
        .distinct()
    )
    probe_prefixes = prefixes.withColumnRenamed("component", "own")
    probe_side = (_salted_lookup if roots is None else _lookup_other_components)(
        probe_prefixes, directory
    )
    probe_side = _assign_shards(
        checkpoint(probe_side.select("node", "n_shingles", "cell").distinct()), "cell"
    )
    index_side = node_cells.join(probe_side.select("cell", "share").distinct(), "cell")

    def to_tile_rows(df: DataFrame, is_indexed: bool) -> DataFrame:
        tile = struct("cell.anchor.*", col("cell.share").alias("lot"), "share").alias(
            "tile"
        )
        return df.select("node", tile, lit(is_indexed).alias("is_indexed"))

    return to_tile_rows(index_side, True).unionByName(to_tile_rows(probe_side, False))


def _with_components(prefixes: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Add ``component``, using ``_UNKNOWN`` for those that fit in a cell so they can share cells."""
    if roots is None:
        return prefixes.withColumn("component", lit(_UNKNOWN))
    sets = prefixes.select("node", "n_shingles").distinct().join(roots, "node", "left")
    sets = sets.select(
        "node", "n_shingles", coalesce("root", "node").alias("component")
    )
    with_sizes = join_groups_with_salting(
        sets, _crowds(sets, "component"), ["component"], "members", "node"
    )
    large_components = with_sizes.filter(col("shares").isNotNull()).select(
        "node", "component"
    )
    return checkpoint(
        prefixes.join(large_components, "node", "left").fillna({"component": _UNKNOWN})
    )


def _salted_lookup(callers: DataFrame, directory: DataFrame) -> DataFrame:
    """Join on signature, salting frequent signatures to avoid skew."""
    n_salts = ceil(col("frequency") / ROWS_PER_SALT).cast("int")
    replicated_directory = directory.withColumn("salt", explode(indices(n_salts)))
    salted_probes = callers.withColumn("salt", pmod(F.hash("node"), n_salts))
    return salted_probes.join(replicated_directory, [*_SIGNATURE, "salt"])


def _lookup_other_components(callers: DataFrame, directory: DataFrame) -> DataFrame:
    """Run ``_salted_lookup``, excluding cells in each probing set's ``own`` component.

    Components are filtered before the join to cells, so skipped probes are never materialised.
    """
    directory = checkpoint(directory)
    join_keys = [*_SIGNATURE, "component"]
    own_component = col("own")
    probes = _salted_lookup(callers, directory.select(join_keys).distinct())
    probes = probes.filter(
        (own_component == _UNKNOWN) | (own_component != col("component"))
    )
    target_cells = (
        probes.select(*join_keys, "salt").distinct().join(directory, join_keys)
    )
    return probes.join(target_cells, [*join_keys, "salt"])


def select_prefix_signatures(
    signatures: DataFrame, sizes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Apply the prefix filter: keep signatures that could be the rarest shared with a similar set.

    Enough shingles must remain from that signature onward to reach the required overlap. That is
    higher if the other set is at least as large, so the index prefix is shorter than the probe
    prefix. ``sizes`` must have ``node`` and ``n_shingles`` columns.
    """
    suffix_window = (
        Window.partitionBy("node")
        .orderBy(desc("frequency"), desc("marker"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining = col("remaining")
    set_size = col("n_shingles")
    return (
        signatures.repartition("node")
        .groupBy("node", "frequency", "marker")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .join(sizes, "node")
        .filter(100 * remaining >= threshold_pct * set_size)
        .withColumn(
            "is_indexed",
            (100 + threshold_pct) * remaining >= 2 * threshold_pct * set_size,
        )
        .drop("weight", "remaining")
    )


def _crowds(sets: DataFrame, key: str) -> DataFrame:
    """Return groups exceeding cell capacity, with set (``members``) and shard (``shares``) counts."""
    cell_load = greatest(col("n_shingles") / SHINGLES_PER_CELL, lit(1 / SETS_PER_CELL))
    return (
        sets.groupBy(key)
        .agg(ceil(F.sum(cell_load)).alias("shares"), count("*").alias("members"))
        .filter(col("shares") > 1)
    )


def _assign_shards(sets: DataFrame, key: str) -> DataFrame:
    """Hash-partition each ``key`` group into cell-sized shards, adding the shard id as ``share``."""
    shard_id = pmod(xxhash64("node", key), coalesce("shares", lit(1)))
    with_shard_counts = join_groups_with_salting(
        sets, _crowds(sets, key), [key], "members", spread_by="node"
    )
    return with_shard_counts.withColumn("share", shard_id).drop("shares", "members")


def _search_sorted_hashes(
    table: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return match indices in sorted ``table`` and in ``hashes``. A bitmap filters most misses."""
    mask = (1 << 22) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[table & mask] = True
    candidate_rows = np.flatnonzero(bitmap[hashes & mask])
    table_indices = np.searchsorted(table, hashes[candidate_rows]).clip(
        max=len(table) - 1
    )
    is_match = table[table_indices] == hashes[candidate_rows]
    return table_indices[is_match], candidate_rows[is_match]


def _pack_postings(
    is_common: bool,
    buckets: np.ndarray,
    nodes: np.ndarray,
    tokens: np.ndarray,
    schema: pa.Schema,
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, with nodes and tokens as binary vectors."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = find_run_starts(buckets)

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    flags = np.full(len(starts), is_common)
    columns = [
        flags,
        buckets[starts],
        pack_by_bucket(nodes),
        pack_by_bucket(tokens.astype(np.uint32)),
    ]
    return pa.record_batch(columns, schema=schema)


def _compute_signatures(
    nodes: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node, frequency and marker of each posting whose token occurs at least twice."""
    order = np.argsort(tokens)
    counts = np.diff(find_run_starts(tokens[order]), append=len(tokens))
    nodes = nodes[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    min_nodes = np.minimum.reduceat(nodes, np.cumsum(counts) - counts)
    return nodes, np.repeat(counts, counts), np.repeat(min_nodes, counts)


def _count_distinct_rows(*columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct rows as columns, followed by a column of occurrence counts."""
    order = np.lexsort(columns[::-1])
    sorted_columns = [values[order] for values in columns]
    starts = find_run_starts(*sorted_columns)
    return [
        *(values[starts] for values in sorted_columns),
        np.diff(starts, append=len(order)),
    ]
