"""Edit similarity join for long lines, whose edit threshold grows with their length.

By the pigeonhole principle, if a line has more disjoint segments than allowed edits, at least the
surplus appears intact in any near duplicate. Enumerating every segment position for every line
length would need a number of keys cubic in the edit threshold. Instead, a line's *query keys* are
disjoint segments anchored at spaces, and its *index keys* are the substrings around all of its
spaces: one key per word. A candidate pair needs at least as many matches as the query line has
surplus segments, and similar character counts, which chance or a shared phrase rarely produces.

A *dense* line has too few spaces for this scheme. It queries with all of its space-anchored index
keys, which finds the segments of non-dense lines. To match other dense lines, it indexes the
substring at every ``STRIDE``-th position and queries ``STRIDE`` adjacent substrings of each
equal-width segment. There are no false negatives.

A *hot group* (the ``crowd`` column) is a large set of lines with enough segments in common, such as
near copies or lines quoting the same passage. Enumerating its pairs would produce a quadratic
number of rows, so its lines are compared in tiles instead, each stopping at its first match. Group
assignment does not affect the result.

The keys are several times larger than the text. They are therefore joined in passes over length
bands, so that only one pass has shuffle data on disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import isqrt, log1p
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventloom.llm.edit_distance import (
    char_counts,
    fixed_width_substring,
    passes_count_filter,
    to_fixed_width,
    within_edit_distance,
)
from eventloom.llm.expressions import indices, let, prefix_scan
from eventloom.llm.groups import join_groups_with_salting, get_shuffle_partitions
from eventloom.runtime import (
    MeasuredFrame,
    checkpoint,
    collect_bounded,
    checkpoint_with_metrics,
    stage_to_parquet,
)
from eventloom.session import default_settings
from eventloom.sources.ledger import union_by_name

STRIDE = 4
PASSES = 7
MIN_CHARS_PER_PASS = 20_000_000
# Sample one in this many lines to detect hot buckets. This affects performance, never results.
SAMPLE_EVERY = 16
CROWDED_IN_SAMPLE = 4
LINES_PER_TILE = 128
# A broadcast key takes several times its eight bytes, and is held three times during the build.
MAX_BROADCAST_LINES = 1_000_000
# Above this many query keys per shuffle partition, use a sort-merge join: hash tables cannot spill.
MAX_HASHED_KEYS = 500_000

# Length band width, as a multiple of the edit threshold. Near duplicates are at most one band apart.
_BAND_WIDTH = 5.0
_MAX_BANDS = 100_000
# Building prefix sums by prepending copies the array each step, so it is faster only for short ones.
_MAX_PREPENDED_SUMS = 200
_COMPARED = ("place", "length", "counts", "line")
# Tiles are small but CPU-heavy, and AQE would coalesce them into a few tasks based on their size.
_SEPARATE_TILES = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class _BandPass(NamedTuple):
    """One join pass over the index keys of ``bands``, or one hash partition (``part``) of them."""

    bands: list[int]
    part: int = 0
    parts: int = 1


def find_near_duplicate_long_lines(
    lines: DataFrame, chars_per_edit: int, min_chars: int
) -> DataFrame:
    """Return the ``digest`` of each line that is a near duplicate of one with a smaller ``place``.

    Each ``line`` must be distinct and have at least ``min_chars`` characters. Near duplicates
    differ by at most one edit per ``chars_per_edit`` characters of the shorter line. Hot groups are
    resolved first. The remaining lines then generate candidates from outside their own group.
    """
    lines = stage_to_parquet(
        _with_segments(lines, chars_per_edit), "long-lines", partition_by=["band"]
    )
    chars_by_band, query_keys_by_band = _compute_band_sizes(lines, chars_per_edit)
    hot_groups = checkpoint_with_metrics(_crowds(lines, chars_per_edit, min_chars))
    duplicate_dfs = []
    unresolved = labelled = lines.withColumn("crowd", lit(None).cast("long"))
    if hot_groups.rows:
        members = stage_to_parquet(
            lines.drop("starts").join(_with_join_hint(hot_groups), "number"),
            "crowded-lines",
        )
        duplicate_dfs.append(
            _find_near_duplicates_in_hot_groups(members, chars_per_edit)
        )
        labelled = lines.join(_with_join_hint(hot_groups), "number", "left")
        resolved = _with_join_hint(
            checkpoint_with_metrics(duplicate_dfs[0].select("number"))
        )
        unresolved = labelled.join(resolved, "number", "left_anti")

    matches_per_pass = (
        _matches(
            unresolved,
            labelled,
            band_pass,
            query_keys_by_band,
            chars_per_edit,
            min_chars,
        )
        for band_pass in _plan_passes(chars_by_band)
    )
    candidates = union_by_name(
        stage_to_parquet(matches, "line-matches") for matches in matches_per_pass
    )
    pairs = stage_to_parquet(_in_order_of_promise(candidates, lines), "line-pairs")
    paired_lines = stage_to_parquet(
        _filter_lines_by_number(
            lines.select("number", "digest", "line"), _explode_pair_numbers(pairs)
        ),
        "paired-lines",
    )
    top_matches = checkpoint_with_metrics(
        _verify_candidate_pairs(
            pairs.filter(col("attempt") == 1), paired_lines, chars_per_edit
        )
    )
    remaining_pairs = pairs.filter(col("attempt") > 1).join(
        top_matches.join_side(), "number", "left_anti"
    )
    duplicate_dfs.append(
        _filter_lines_by_number(
            paired_lines,
            top_matches.frame.union(
                _verify_candidate_pairs(remaining_pairs, paired_lines, chars_per_edit)
            ),
        )
    )
    return union_by_name(df.select("digest") for df in duplicate_dfs)


def _compute_band_sizes(
    lines: DataFrame, chars_per_edit: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the character count and an upper bound on query keys for each non-empty band."""
    band_sizes = (
        _explode_candidate_bands(lines.withColumn("own", col("band")), chars_per_edit)
        .groupBy("band")
        .agg(
            F.sum(when(col("band") == col("own"), col("length"))).alias("chars"),
            F.sum("sought").alias("sought"),
        )
    )
    rows = collect_bounded(band_sizes.filter(col("chars") > 0), _MAX_BANDS, "bands")
    return {row.band: row.chars for row in rows}, {row.band: row.sought for row in rows}


def _plan_passes(chars_by_band: Mapping[int, int]) -> Iterator[_BandPass]:
    """Group adjacent bands into passes of similar size, splitting oversized bands into several."""
    target_size = max(MIN_CHARS_PER_PASS, sum(chars_by_band.values()) / PASSES)
    groups, sizes = [[]], [0]
    for band, chars in sorted(chars_by_band.items()):
        if sizes[-1] and sizes[-1] + chars > target_size:
            groups.append([])
            sizes.append(0)
        groups[-1].append(band)
        sizes[-1] += chars
    for bands, size in zip(groups, sizes):
        num_parts = max(1, round(size / target_size))
        yield from (_BandPass(bands, part, num_parts) for part in range(num_parts))


def _with_segments(lines: DataFrame, chars_per_edit: int) -> DataFrame:
    """Add ``number``, ``length``, ``band``, ``counts`` and segment ``starts`` (null if dense).

    Also adds ``sought``, an upper bound on the line's query keys in one band.
    """
    space_offset, width = _get_space_segment_shape(chars_per_edit)
    length = col("length")
    max_edits = _int_div(length, chars_per_edit)

    def prepend_sum(acc: Column, chunk: Column) -> Column:
        return array_prepend(acc, acc[0] + F.length(chunk))

    def segment_starts(chunks: Column) -> Column:
        num_chunks = F.size(chunks)
        reversed_sums = aggregate(chunks, lit([-width]), prepend_sum)
        deltas = transform(
            chunks, lambda chunk, i: F.length(chunk) - when(i == 0, width).otherwise(0)
        )
        return (
            when(num_chunks <= max_edits, None)
            .when(
                num_chunks <= _MAX_PREPENDED_SUMS,
                reverse(F.slice(reversed_sums, 1, num_chunks)),
            )
            .otherwise(prefix_scan(deltas, lambda a, b: a + b))
        )

    # A chunk spans from the end of one segment to the end of the next. The regex never backtracks.
    chunk_pattern = rf"(?s)\G.{{{space_offset}}}[^ ]*+ .{{{width - space_offset - 1}}}"
    segmented = lines.withColumn("length", F.length("line")).withColumns(
        {
            "number": monotonically_increasing_id(),
            "counts": char_counts(col("line"), length),
            "starts": let(
                regexp_extract_all("line", lit(chunk_pattern), 0), segment_starts
            ),
            "band": _band(length, _BAND_WIDTH / chars_per_edit),
        }
    )
    dense_key_count = F.size(split("line", " ")) + STRIDE * (max_edits + 1)
    return segmented.withColumn(
        "sought", coalesce(array_size("starts"), dense_key_count)
    )


def _build_segment_entries(
    lines: DataFrame, chars_per_edit: int, min_chars: int, seeks: bool
) -> DataFrame:
    """Return one row per query key (if ``seeks``) or index key of each line.

    ``bucket`` is a hash of the substring and the row's ``band``. ``size`` is the size of the
    equal-width segments, or 0 for space-anchored substrings.
    """
    min_edit_threshold = min_chars // chars_per_edit
    stride = min(
        STRIDE, chars_per_edit * min_edit_threshold // (min_edit_threshold + 1)
    )
    space_offset, anchored_width = _get_space_segment_shape(chars_per_edit)
    length, chars, size, start, width = map(
        col, ("length", "chars", "size", "start", "width")
    )
    max_edits = _int_div(length, chars_per_edit)
    is_dense = col("starts").isNull()

    def segment_size(line_length: Column) -> Column:
        edit_threshold = greatest(
            _int_div(line_length, chars_per_edit), lit(min_edit_threshold)
        )
        return _int_div(edit_threshold * chars_per_edit, edit_threshold + 1)

    starts = sequence(lit(0), length - width)
    if seeks:
        sizes = array(segment_size(length))
        starts = coalesce("starts", starts)
        is_aligned = (start % size < stride) & (_int_div(start, size) <= max_edits)
    else:
        sizes = sequence(
            segment_size(length - max_edits), segment_size(length + max_edits)
        )
        is_aligned = start % stride == 0
    sizes = when(is_dense, array_append(sizes, 0)).otherwise(lit([0]))
    is_space_anchored = fixed_width_substring(
        chars, start + space_offset
    ) == to_fixed_width(lit(" "))
    min_matches = when(is_dense, 1).otherwise(F.size("starts") - max_edits)
    return (
        lines.withColumns({"chars": to_fixed_width(col("line")), "needed": min_matches})
        .withColumn("size", explode(sizes))
        .withColumn(
            "width", when(size == 0, anchored_width).otherwise(size - stride + 1)
        )
        .withColumn("start", explode(starts))
        .filter(when(size == 0, is_space_anchored).otherwise(is_aligned))
        .withColumn(
            "bucket", xxhash64("band", fixed_width_substring(chars, start, width))
        )
    )


def _crowds(lines: DataFrame, chars_per_edit: int, min_chars: int) -> DataFrame:
    """Return the group id (``crowd``) and ``typical`` score of each line in a hot group.

    Each hot bucket has one of its lines as leader. A line is assigned to the lowest-numbered leader
    whose buckets give it the required matches. Lines with fewer rare segments score higher.
    """
    lines = lines.withColumn("band", lit(0))
    sample = lines.filter(F.hash("digest") % SAMPLE_EVERY == 0)
    hot_buckets = (
        _build_segment_entries(sample, chars_per_edit, min_chars, seeks=True)
        .groupBy("bucket")
        .agg(
            (count("*") * SAMPLE_EVERY).alias("members"),
            F.min("number").alias("leader"),
        )
        .filter(col("members") >= CROWDED_IN_SAMPLE * SAMPLE_EVERY)
    )
    query_columns = ["number", "needed", "sought"]
    query_entries = _build_segment_entries(
        lines, chars_per_edit, min_chars, True
    ).select("bucket", *query_columns)
    leader = col("leader")
    matches = col("matches")
    return (
        join_groups_with_salting(
            query_entries, hot_buckets, ["bucket"], "members", spread_by="number"
        )
        .filter(leader.isNotNull())
        .groupBy(*query_columns, "leader")
        .agg(count("*").alias("matches"))
        .groupBy("number")
        .agg(
            F.min(when(matches >= greatest("needed", lit(2)), leader)).alias("crowd"),
            (F.sum(matches) - F.max("sought")).alias("typical"),
        )
        .filter(col("crowd").isNotNull())
    )


def _find_near_duplicates_in_hot_groups(
    members: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Return ``number`` and ``digest`` of each line with an earlier near duplicate in its group.

    Each line is first compared with the most typical earlier line in its stripe, which resolves
    near copies in linear time. The rest go through a self-join that is split into a square grid of
    tiles per group and band, to keep every task busy.
    """
    group_keys = ["crowd", "band"]
    group_sizes = members.groupBy(*group_keys).agg(count("*").alias("members"))
    max_stripes = 2 * isqrt(get_shuffle_partitions(members))
    num_stripes = least(ceil(col("members") / LINES_PER_TILE), lit(max_stripes)).cast(
        "int"
    )
    stripe_id = pmod(xxhash64("digest"), num_stripes).cast("int")
    all_stripe_ids = explode(indices(num_stripes))

    def with_group_size(lines: DataFrame) -> DataFrame:
        joined = join_groups_with_salting(
            lines, group_sizes, group_keys, "members", spread_by="number"
        )
        return joined.filter(col("members").isNotNull())

    other, length = col("other"), col("length")
    max_edits = _int_div(least(length, other["length"]), chars_per_edit)
    is_candidate = passes_count_filter(
        col("counts"), other["counts"], other["length"] - length, max_edits
    ) & (other["place"] < col("place"))
    is_near_duplicate = when(
        is_candidate, within_edit_distance(col("line"), other["line"], max_edits)
    )

    sized_members = with_group_size(members)
    stripe_window = Window.partitionBy(*group_keys, stripe_id).orderBy("place")
    preceding_window = stripe_window.rowsBetween(Window.unboundedPreceding, -1)
    prechecked = sized_members.withColumn(
        "other", F.max(struct("typical", *_COMPARED)).over(preceding_window)
    )
    prechecked = prechecked.select(
        *members.columns, is_near_duplicate.otherwise(False).alias("is_settled")
    )
    prechecked = stage_to_parquet(prechecked, "tried-lines")

    later = with_group_size(
        _explode_candidate_bands(prechecked.filter(~col("is_settled")), chars_per_edit)
    )
    later = later.withColumn("row", stripe_id).withColumn("across", all_stripe_ids)
    earlier = sized_members.select(
        *group_keys,
        all_stripe_ids.alias("row"),
        stripe_id.alias("across"),
        struct(*_COMPARED).alias("other"),
    )
    tile_conditions = [
        col(f"later.{key}") == col(f"earlier.{key}")
        for key in (*group_keys, "row", "across")
    ]
    tile_matches = later.alias("later").join(
        earlier.alias("earlier").hint("merge"),
        [*tile_conditions, is_near_duplicate],
        "left_semi",
    )
    duplicates = union_by_name(
        df.select("number", "digest")
        for df in (prechecked.filter("is_settled"), tile_matches)
    )
    with default_settings(members.sparkSession, _SEPARATE_TILES):
        return stage_to_parquet(duplicates.distinct(), "close-lines")


def _matches(
    seekers: DataFrame,
    lines: DataFrame,
    share: _BandPass,
    sought_in_band: Mapping[int, int],
    chars_per_edit: int,
    min_chars: int,
) -> DataFrame:
    """Count the segment ``matches`` for each pair of lines in one pass.

    The edits to the left and right of an intact segment bound how far its position can shift.
    """

    def filter_to_bands(table: DataFrame, margin: int = 0) -> DataFrame:
        # Unlike scalar literals, an array literal keeps the generated code identical across passes.
        bands = {
            band + offset for band in share.bands for offset in (-margin, 0, margin)
        }
        return table.filter(
            array_contains(lit(sorted(bands)).cast("array<int>"), col("band"))
        )

    def build_entries(table: DataFrame, seeks: bool) -> DataFrame:
        keyed = _build_segment_entries(
            filter_to_bands(table), chars_per_edit, min_chars, seeks
        )
        if share.parts == 1:
            return keyed
        return keyed.filter(pmod("bucket", lit(share.parts)) == share.part)

    num_query_keys = sum(sought_in_band[band] for band in share.bands) / share.parts
    join_strategy = (
        "shuffle_hash"
        if num_query_keys <= MAX_HASHED_KEYS * get_shuffle_partitions(lines)
        else "merge"
    )
    query_entries = build_entries(
        _explode_candidate_bands(filter_to_bands(seekers, 1), chars_per_edit), True
    ).hint(join_strategy)
    index_entries = build_entries(lines, False).select(
        "bucket",
        col("number").alias("other"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("length", "start", "counts", "crowd")
        ),
    )

    length = col("length")
    other_length = col("other_length")
    shift = col("other_start") - col("start")
    length_diff = other_length - length
    min_length = least(length, other_length)
    max_edits = _int_div(min_length, chars_per_edit)
    # Every segment matches its own line, so reject self-matches first. The costliest filter is last.
    is_candidate = (
        (col("number") != col("other"))
        & coalesce(col("crowd") != col("other_crowd"), lit(True))
        & (
            (F.abs(shift) + F.abs(length_diff - shift)).cast("long") * chars_per_edit
            <= min_length
        )
        & passes_count_filter(
            col("counts"), col("other_counts"), length_diff, max_edits
        )
    )
    match_counts = _count_matches(
        query_entries.join(index_entries, "bucket").filter(is_candidate)
    )
    return _filter_by_min_matches(match_counts) if share.parts == 1 else match_counts


def _explode_candidate_bands(lines: DataFrame, chars_per_edit: int) -> DataFrame:
    """Replicate each line into every ``band`` that could contain a near duplicate."""
    length = col("length")
    max_edits = _int_div(length, chars_per_edit)
    band_bounds = (
        _band(bound, _BAND_WIDTH / chars_per_edit)
        for bound in (length - max_edits, length + max_edits)
    )
    return lines.withColumn("band", explode(sequence(*band_bounds)))


def _count_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("number", "other", "needed").agg(count("*").alias("matches"))


def _filter_by_min_matches(match_counts: DataFrame) -> DataFrame:
    return match_counts.filter(col("matches") >= col("needed"))


def _in_order_of_promise(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank each line's earlier candidates by match count; ``attempt`` 1 has the most matches."""
    totals = candidates.groupBy("number", "other", "needed").agg(
        F.sum("matches").alias("matches")
    )
    rank_window = Window.partitionBy("number").orderBy(desc("matches"), "other")
    return (
        _join_pair_column(_filter_by_min_matches(totals), lines, "place")
        .filter(col("other_place") < col("place"))
        .select("number", "other", row_number().over(rank_window).alias("attempt"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, chars_per_edit: int
) -> DataFrame:
    """Return the ``number`` of each line within the edit threshold of a paired ``other`` line."""
    line = col("line")
    other_line = col("other_line")
    max_edits = _int_div(least(F.length(line), F.length(other_line)), chars_per_edit)
    verified = _join_pair_column(pairs, lines, "line").filter(
        within_edit_distance(line, other_line, max_edits)
    )
    return stage_to_parquet(verified.select("number").distinct(), "close-lines")


def _join_pair_column(pairs: DataFrame, lines: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` from line ``number``, and ``other_<name>`` from line ``other``.

    Both joins use the same lookup table, so Spark scans and shuffles it only once.
    """
    pairs = checkpoint(pairs)
    lookup = _filter_lines_by_number(
        lines.select("number", name), _explode_pair_numbers(pairs)
    ).hint("merge")
    return (
        pairs.alias("pair")
        .join(lookup.alias("partner"), col("pair.other") == col("partner.number"))
        .join(lookup.alias("own"), col("pair.number") == col("own.number"))
        .select("pair.*", f"own.{name}", col(f"partner.{name}").alias(f"other_{name}"))
    )


def _explode_pair_numbers(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("number", "other")).alias("number"))


def _filter_lines_by_number(lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """Semi-join ``lines`` to the deduplicated ``numbers``, which are broadcast only if small."""
    return lines.join(
        _with_join_hint(checkpoint_with_metrics(numbers.distinct())),
        "number",
        "left_semi",
    )


def _with_join_hint(table: MeasuredFrame) -> DataFrame:
    can_broadcast = table.is_small and table.rows <= MAX_BROADCAST_LINES
    return table.frame.hint("broadcast" if can_broadcast else "merge")


def _get_space_segment_shape(chars_per_edit: int) -> tuple[int, int]:
    """Return the offset of a segment's anchor space and its width, which leaves room for gaps."""
    width = chars_per_edit * 7 // 10
    return width // 3, width


def _band(length: Column, growth_rate: float) -> Column:
    return (log(length) / log1p(growth_rate)).cast("int")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return (dividend / divisor).cast("int")
