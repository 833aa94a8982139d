"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *node*, so they add no more work.
2. Nodes are partitioned into tiles of bounded size (``shingle_routing``).
3. Each tile indexes its count vectors in an R-tree, queries it, and verifies the candidate pairs on
   their full sets (``count_tree``). It returns counts and a spanning forest instead of the pairs.
4. The forests are merged into connected components.

Shingles are compared by 64-bit hashes and sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from eventloom.llm.batches import arrow_schema, split_text_batches
from eventloom.llm.components import connected_components
from eventloom.llm.count_tree import CountTree
from eventloom.llm.expressions import document_key, sanitise_text
from eventloom.llm.groups import join_groups_with_salting, get_shuffle_partitions
from eventloom.llm.shingle_routing import (
    RECURRING,
    assign_tiles,
    collect_common_shingles,
    select_prefix_signatures,
    find_recurring_shingles,
    count_shared_signatures,
    assign_trial_tiles,
)
from eventloom.llm.shingles import compute_shingle_sets
from eventloom.runtime import (
    MeasuredFrame,
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
)

SHINGLE_WORDS = 5
MIN_PERCENT = 75

_SUMMARIES = (
    "document struct<no_id: boolean, doc_id: bigint, text_hash: bigint>, "
    f"n_shingles bigint, digest binary, recurring {RECURRING}"
)
_FOREST = "node bigint, root bigint, links bigint"


def jaccard_components(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets are at least ``percent`` similar.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its connected component) and ``n_links`` (the number of other rows it matches). Counting
    links compares every pair in a cluster of distinct near-duplicates. If ``count_links`` is false,
    that column is omitted and the same components are found in time linear in the cluster size.

    Texts are never truncated. Null or wordless texts match nothing. Each row is a separate
    document, so duplicate rows match each other. Null ids sort last when choosing the smallest id.
    Other columns are ignored. Empty input produces empty output.
    """
    return _link_similar_documents(documents, width, percent, count_links).select(
        "document.doc_id",
        "n_shingles",
        col("leader")["doc_id"].alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def deduplicate_by_component(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` cluster, with all columns.

    If that row has exact duplicates, only one is kept. Rows without any words are always kept.
    """
    duplicates = (
        _link_similar_documents(documents, width, percent, count_links=False)
        .filter(col("n_links") > 0)
        .groupBy("document", (col("document") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    duplicates = checkpoint_with_metrics(
        duplicates.drop("count"), repeated_leaders=count_if("leads")
    )
    # Nest the input columns in a struct to avoid name collisions.
    keyed_df = documents.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    keyed_df = keyed_df.join(duplicates.join_side(), "document", "left")
    deduplicated_df = keyed_df.filter(col("leads").isNull())
    if duplicates.metrics["repeated_leaders"]:
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.filter("leads").dropDuplicates(["document"])
        )
    return deduplicated_df.select("row.*")


def _link_similar_documents(
    documents: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, ``n_links`` and component ``leader``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity lies above 0 and up to 100"
        )
    texts = documents.select(
        document_key().alias("document"), sanitise_text("text").alias("text")
    )
    summaries_df = checkpoint(_summarise_shingle_sets(texts, width))
    nodes = _deduplicate_sets(summaries_df)
    prefixes_df = checkpoint(
        _compute_prefixes(texts, summaries_df, nodes, width, percent)
    )

    def search_tiles(tiles: DataFrame) -> DataFrame:
        return checkpoint(_search(texts, nodes.frame, tiles, width, percent))

    if count_links or (trial_tiles_df := assign_trial_tiles(prefixes_df)) is None:
        forests_df = search_tiles(assign_tiles(prefixes_df))
    else:
        trial_forests_df = search_tiles(trial_tiles_df)
        roots_df = connected_components(trial_forests_df.select("node", "root"))
        star_edges_df = trial_forests_df.drop("root").join(roots_df, "node", "left")
        star_edges_df = star_edges_df.withColumn("root", coalesce("root", "node"))
        forests_df = checkpoint(
            search_tiles(assign_tiles(prefixes_df, roots_df)).unionByName(star_edges_df)
        )

    components_df = _resolve_components(nodes.frame, forests_df)
    joined_df = join_groups_with_salting(
        summaries_df.drop("recurring"), components_df, ["digest"], "copies", "document"
    )
    return joined_df.select(
        "document",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("leader", "document").alias("leader"),
    )


def _summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute each set's size and digest. A batch's first row also lists its recurring shingles."""
    schema = arrow_schema(_SUMMARIES)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            sizes = [len(tokens) for tokens in shingle_sets]
            digests = [xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets]
            text_hashes = batch["document"].field("text_hash").to_numpy()
            recurring = find_recurring_shingles(shingle_sets, text_hashes)
            recurring_col = pa.ListArray.from_arrays(
                [0] + [len(recurring)] * len(shingle_sets), recurring
            )
            columns = [batch["document"], sizes, digests, recurring_col]
            yield pa.record_batch(columns, names=schema.names).cast(schema)

    return texts.mapInArrow(summarise_batches, _SUMMARIES)


def _deduplicate_sets(summaries_df: DataFrame) -> MeasuredFrame:
    """Assign a node id to each distinct set. The checkpoint keeps ids stable on executor loss."""
    nodes = (
        summaries_df.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("document").alias("document"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    set_size = col("n_shingles")
    return checkpoint_with_metrics(
        nodes, shingles=F.sum(set_size), with_copies=F.sum(set_size * col("copies"))
    )


def _compute_prefixes(
    texts: DataFrame,
    summaries_df: DataFrame,
    nodes: MeasuredFrame,
    width: int,
    percent: int,
) -> DataFrame:
    """Compute the prefix signatures used to assign each node to tiles.

    Shingle sets are recomputed from the text, which is cheaper than storing them.
    """
    node_texts_df = texts.join(
        nodes.join_side(nodes.frame.select("document", "node")), "document"
    )
    signatures_df = count_shared_signatures(
        node_texts_df.select("node", "text"),
        width,
        nodes.metrics["shingles"] or 0,
        collect_common_shingles(
            summaries_df.select(inline("recurring")), nodes.metrics["with_copies"] or 0
        ),
    )
    sizes_df = nodes.join_side(nodes.frame.select("node", "n_shingles"))
    return select_prefix_signatures(signatures_df, sizes_df, percent)


def _search(
    texts: DataFrame, nodes: DataFrame, tiles: DataFrame, width: int, percent: int
) -> DataFrame:
    """Shuffle each shingle set to its assigned tiles and run the similarity search per tile."""
    assignments_df = (
        tiles.groupBy("node")
        .agg(collect_list(struct("tile", "is_indexed")).alias("stops"))
        .join(nodes.select("node", "document", "copies"), "node")
    )
    assigned_texts_df = texts.join(broadcast_if_small(assignments_df), "document").drop(
        "document"
    )
    members_df = _with_shingle_sets(assigned_texts_df, width).select(
        "node", "copies", "tokens", inline("stops")
    )

    schema = arrow_schema(_FOREST)

    def process_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_arrays(_search_tile(tile, percent), schema=schema)

    # A tile's cost is not proportional to its byte size, so AQE must not coalesce small partitions.
    by_tile = members_df.repartition(
        get_shuffle_partitions(members_df), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(process_tile, _FOREST)


def _with_shingle_sets(rows: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``tokens``, its shingle set serialised as bytes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = [
                tokens.tobytes()
                for tokens in compute_shingle_sets(batch["text"], width)
            ]
            yield batch.drop_columns("text").append_column(
                "tokens", pa.array(shingle_sets, pa.binary())
            )

    return rows.mapInArrow(
        shingle_batches, rows.drop("text").withColumn("tokens", lit(b"")).schema
    )


def _search_tile(tile: pa.Table, percent: int) -> list[np.ndarray]:
    """Match each probe set against the indexed sets that precede it in (size, node) order.

    Returns the matched nodes, their roots in a spanning forest, and how many rows each one matches.
    """
    shingle_sets = [
        np.frombuffer(tokens, np.uint64) for tokens in tile["tokens"].to_pylist()
    ]
    nodes, copies, is_indexed = (
        tile[name].to_numpy() for name in ("node", "copies", "is_indexed")
    )
    # Deduplicate repeated input rows. A probe sorts before its own index entry, so no self-matches.
    sort_keys = zip(map(len, shingle_sets), nodes.tolist(), is_indexed.tolist())
    rows = np.array(
        [
            row
            for _, row in sorted(
                {key: row for row, key in enumerate(sort_keys)}.items()
            )
        ]
    )
    indexed_rows = rows[is_indexed[rows]]
    indexed_before = np.cumsum(is_indexed[rows])
    probe_mask = ~is_indexed[rows] & (indexed_before > 0)

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    tree = (
        CountTree([shingle_sets[row] for row in indexed_rows])
        if probe_mask.any()
        else None
    )
    for probe, num_preceding in zip(rows[probe_mask], indexed_before[probe_mask]):
        matches = indexed_rows[
            tree.similar(shingle_sets[probe], percent, num_preceding)
        ]
        link_counts[probe] += copies[matches].sum()
        link_counts[matches] += copies[probe]
        roots_to_merge = np.append(roots[matches], roots[probe])
        for root in set(roots_to_merge.tolist()):
            roots[roots == root] = roots_to_merge.min()
    return [values[link_counts > 0] for values in (nodes, roots, link_counts)]


def _resolve_components(nodes: DataFrame, forests_df: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies``, ``n_links`` and ``leader`` per linked or duplicated set."""
    roots_df = connected_components(forests_df.select("node", "root"))
    degrees_df = forests_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = checkpoint(
        nodes.join(degrees_df, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(roots_df, "node", "left")
        .select(
            "digest",
            "document",
            "copies",
            "n_links",
            coalesce("root", "node").alias("root"),
        )
    )
    components_df = linked_df.groupBy("root").agg(
        F.min("document").alias("leader"), count("*").alias("members")
    )
    joined_df = join_groups_with_salting(
        linked_df, components_df, ["root"], "members", spread_by="digest"
    )
    return joined_df.select("digest", "copies", "n_links", "leader")
