"""Exact and near-duplicate line removal across a corpus.

Exact duplicates are collapsed first. The distinct lines then go through a segment-partition edit
similarity join: only segment hashes are shuffled, text is fetched for the few lines that share a
bucket, and a semi-join checks each for an earlier near duplicate, so pairs are never materialised.
Long lines have an edit threshold proportional to their length and are handled in ``long_lines``.
Everything here is implemented with Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from eventloom.functions.values import column, make_struct
from eventloom.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    passes_parity_filter,
    segment_keys,
    common_prefix_length,
    remove_segment,
)
from eventloom.llm.expressions import (
    WHITE_SPACE,
    document_key,
    indices,
    let,
    sanitise_text,
)
from eventloom.llm.groups import join_groups_with_salting, get_shuffle_partitions
from eventloom.llm.long_lines import find_near_duplicate_long_lines
from eventloom.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    stage_to_parquet,
)
from eventloom.sources.ledger import union_by_name

MAX_BUCKET_LINES = 4096
LINES_PER_TILE = 128

_LINE = ("place", "digest", "line", "parity")
_MEMBERSHIP = ("bucket", "bucket_size", "is_indexed")


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds that determine which lines are duplicates.

    Two lines may differ by ``max_edits``, or by one edit per ``chars_per_edit`` characters of the
    shorter line, whichever is greater. Lines shorter than ``min_chars_for_edits`` are often similar
    by chance, so they must match exactly.
    """

    max_edits: int = 2
    min_chars_for_edits: int = 24
    chars_per_edit: int = 20

    def __post_init__(self) -> None:
        if self.min_chars_for_edits <= 2 * self.max_edits:
            raise ValueError(
                "lines compared by edits must be longer than twice max_edits"
            )
        if self.chars_per_edit < 2:
            raise ValueError("chars_per_edit must be at least 2")

    @property
    def long_chars(self) -> int:
        """The minimum length at which lines may differ by more than ``max_edits``."""
        return max(self.chars_per_edit * (self.max_edits + 1), self.min_chars_for_edits)

    def counts(self, line: Column) -> Column:
        """Return whether a line is non-blank. Blank lines are excluded from deduplication."""
        return line.rlike(f"[^{WHITE_SPACE}]")


def remove_repeated_lines(
    documents: DataFrame,
    rules: LineDedupRules = LineDedupRules(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` from ``text``.

    All other columns and lines are unchanged. With ``drop_emptied``, a document is dropped if the
    removal leaves only blank lines. Null and empty texts are preserved, and empty input produces
    empty output.
    """
    removals = (
        find_repeated_lines(documents, rules)
        .groupBy("document")
        .agg(collect_list("line_number").alias("removed"))
    )
    # Nest the caller's columns in a struct to avoid column name collisions.
    rows = documents.select(document_key().alias("document"), struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(removals), "document", "left")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(indices(size(lines)), "removed")
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    old_text = col("row")["text"]
    is_unchanged = col("removed").isNull()
    new_text = when(is_unchanged, old_text).otherwise(
        let(split(sanitise_text(old_text), "\n"), join_remaining_lines)
    )
    rows = rows.withColumn("row", col("row").withField("text", new_text))
    if drop_emptied:
        lines = split(col("row")["text"], "\n")
        rows = rows.filter(is_unchanged | exists(lines, rules.counts))
    return rows.select("row.*")


def find_repeated_lines(
    documents: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Find lines that are exact or near duplicates of an earlier line according to ``rules``.

    Texts of any length are split on line feeds. Lines are ordered by ``doc_id`` (nulls last, ties
    broken by a hash of the text), then by line number; the earlier line may itself be a duplicate.
    Blank lines are ignored, and edits are allowed only between lines with at least
    ``min_chars_for_edits`` characters. Rows with the same id and text are treated as one document.

    Returns ``document`` (its ``document_key``), the zero-based ``line_number``, and ``is_exact``.
    """
    occurrences = _extract_line_occurrences(documents, rules)
    length = col("length")
    # A line just above the long-line threshold can still be within ``max_edits`` of a short one.
    in_short_range = length.between(
        rules.min_chars_for_edits, rules.long_chars + rules.max_edits - 1
    )
    digests = stage_to_parquet(
        occurrences.withColumn("length", F.length("line"))
        .withColumn("short", when(in_short_range, col("line")))
        .drop("line"),
        "line-digests",
    )
    distinct_lines = stage_to_parquet(
        digests.groupBy("digest", "length").agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            first("short").alias("short"),
        ),
        "distinct-lines",
    )

    entries = _split_hot_buckets(
        _build_bucket_entries(distinct_lines, rules), rules.max_edits
    )
    long_lines = _get_first_occurrences(distinct_lines, occurrences, rules.long_chars)
    near_duplicates = _close_to_earlier(entries, rules.max_edits).union(
        find_near_duplicate_long_lines(
            long_lines, rules.chars_per_edit, rules.long_chars
        )
    )
    near_duplicates = broadcast_if_small(
        near_duplicates.distinct().withColumn("is_near", lit(True))
    )
    duplicates = (
        distinct_lines.drop("length", "short")
        .join(near_duplicates, "digest", "left")
        .filter(col("is_near") | (col("copies") > 1))
    )
    flagged = join_groups_with_salting(
        digests, duplicates, ["digest"], "copies", "place"
    )
    is_exact = col("place") != col("first")
    return flagged.filter(is_exact | col("is_near")).select(
        "place.*", is_exact.alias("is_exact")
    )


def _extract_line_occurrences(documents: DataFrame, rules: LineDedupRules) -> DataFrame:
    lines = documents.select(document_key().alias("document"), "text").select(
        "document",
        posexplode(split(sanitise_text("text"), "\n")).alias("line_number", "line"),
    )
    line = col("line")
    return lines.filter(rules.counts(line)).select(
        struct("document", "line_number").alias("place"),
        unhex(substring(sha2(line, 256), 1, 32)).alias("digest"),
        line,
    )


def _get_first_occurrences(
    distinct_lines: DataFrame, occurrences: DataFrame, min_chars: int
) -> DataFrame:
    """Return the first occurrence of each line with at least ``min_chars`` characters."""
    duplicates = distinct_lines.filter(
        (col("copies") > 1) & (col("length") >= min_chars)
    )
    lines = occurrences.filter(F.length("line") >= min_chars)
    joined = join_groups_with_salting(
        lines, duplicates.drop("length", "short"), ["digest"], "copies", "place"
    )
    return joined.filter(col("place") == coalesce("first", "place")).select(
        occurrences.columns
    )


def _build_bucket_entries(
    distinct_lines: DataFrame, rules: LineDedupRules
) -> DataFrame:
    """Return one row per line and shared bucket; ``rest`` is the line with its segment removed."""
    lines = distinct_lines.filter(col("short").isNotNull()).select(
        col("first").alias("place"), "digest", col("short").alias("line")
    )
    keyed = lines.withColumn("keys", segment_keys(col("line"), rules.max_edits))
    # With a plain ``posexplode``, Spark would add an emptiness check that computes the keys twice.
    entries = keyed.select(
        "place", posexplode_outer("keys").alias("number", "bucket")
    ).select(
        "bucket",
        "number",
        "place",
        (col("number") <= rules.max_edits).alias("is_indexed"),
    )
    candidates = (
        _filter_shared_buckets(entries)
        .groupBy("place")
        .agg(collect_list(struct(*_MEMBERSHIP, "number")).alias("buckets"))
    )
    candidate_lines = lines.join(broadcast_if_small(candidates), "place")
    candidate_lines = checkpoint(
        candidate_lines.withColumn("parity", bigram_parity(col("line")))
    )
    remainder = remove_segment(col("line"), col("number"), rules.max_edits)
    return (
        candidate_lines.select(*_LINE, inline("buckets"))
        .withColumn("rest", remainder)
        .drop("number")
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with multiple entries, at least one of them indexed, and add ``bucket_size``."""
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("bucket_size"), F.max("is_indexed").alias("has_index"))
        .filter(col("has_index") & (col("bucket_size") > 1))
        .drop("has_index")
    )
    joined = join_groups_with_salting(
        entries, shared_buckets, ["bucket"], "bucket_size", spread_by="place"
    )
    return joined.filter(col("bucket_size").isNotNull())


def _split_hot_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split hot buckets by re-segmenting ``rest`` without its common prefix and suffix.

    Lines generated from one template share segments without being near duplicates, and comparing
    them pairwise would be quadratic. Each iteration shortens ``rest``, so the loop terminates.
    """
    finalised_entries = []
    while (
        hot_buckets := checkpoint_with_metrics(_find_hot_buckets(entries, max_edits))
    ).rows:
        joined = join_groups_with_salting(
            entries, hot_buckets.frame, ["bucket"], "members", spread_by="place"
        )
        finalised_entries.append(
            joined.filter(col("members").isNull()).select(entries.columns)
        )

        trimmed_text = substring(
            "rest", col("prefix") + 1, F.length("rest") - col("shared")
        )
        hot_entries = joined.filter(col("members").isNotNull()).withColumn(
            "core", trimmed_text
        )
        keyed = hot_entries.withColumn("keys", segment_keys(col("core"), max_edits))
        rebucketed = keyed.select(
            "*", posexplode("keys").alias("number", "key")
        ).select(
            *_LINE,
            xxhash64("bucket", "key").alias("bucket"),
            (col("is_indexed") & (col("number") <= max_edits)).alias("is_indexed"),
            remove_segment(col("core"), col("number"), max_edits).alias("rest"),
        )
        entries = checkpoint(_filter_shared_buckets(rebucketed))
    return union_by_name([*finalised_entries, entries])


def _find_hot_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return each hot bucket with the prefix length and total length to trim from ``rest``.

    Trimming a common prefix or suffix preserves edit distance. The amount is capped so that enough
    characters remain to split into segments.
    """

    def group_prefix_length(text: Column) -> Column:
        return common_prefix_length(F.min(text), F.max(text))

    max_trim = F.min(F.length("rest")) - (max_edits + 1)
    prefix_length = group_prefix_length(col("rest"))
    suffix_length = group_prefix_length(reverse("rest"))
    return (
        entries.filter(col("bucket_size") > MAX_BUCKET_LINES)
        .groupBy("bucket")
        .agg(
            count("*").alias("members"),
            least(prefix_length, max_trim).alias("prefix"),
            least(prefix_length + suffix_length, max_trim).alias("shared"),
        )
        .filter(col("shared") >= 0)
    )


def _close_to_earlier(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the digests of lines within ``max_edits`` of an earlier line in the same bucket.

    The self-join of a large bucket is split into a square grid of tiles to keep every task busy.
    """
    max_stripes = 2 * isqrt(get_shuffle_partitions(entries))
    num_stripes = least(ceil(col("bucket_size") / LINES_PER_TILE), lit(max_stripes))
    tiled = entries.withColumns(
        {
            "own": pmod(F.hash("digest"), num_stripes).cast("int"),
            "stripes": num_stripes.cast("int"),
        }
    ).withColumn("other", explode(indices(col("stripes"))))

    def build_join_side(alias: str, tile_row: str, tile_column: str) -> DataFrame:
        tile = make_struct(
            bucket=column("bucket"), row=column(tile_row), across=column(tile_column)
        )
        return tiled.select(tile.alias("tile"), *_LINE, "is_indexed").alias(alias)

    def column_pair(field: str) -> tuple[Column, Column]:
        return col(f"later.{field}"), col(f"earlier.{field}")

    is_candidate = (
        passes_parity_filter(*column_pair("parity"), max_edits)
        & (col("later.is_indexed") | col("earlier.is_indexed"))
        & (col("earlier.place") < col("later.place"))
    )
    distance = when(is_candidate, banded_edit_distance(*column_pair("line"), max_edits))
    join_condition = (col("later.tile") == col("earlier.tile")) & (
        distance <= max_edits
    )
    later = build_join_side("later", "own", "other")
    earlier = build_join_side("earlier", "other", "own")
    return (
        later.join(earlier.hint("merge"), join_condition, "left_semi")
        .select("digest")
        .distinct()
    )
