"""Tests for edit-distance line deduplication against a brute-force reference."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, least, lit, pmod

from eventloom.llm import line_dedup, long_lines
from eventloom.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    char_counts,
    passes_count_filter,
    wordwise_distance_bound,
    passes_parity_filter,
    segment_keys,
    within_edit_distance,
)
from eventloom.llm.line_dedup import LineDedupRules, remove_repeated_lines
from tests.comparison import assert_rows
from tests.llm.texts import WORD, edit_distance, generate_text, apply_random_edits


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_banded_distance_and_filters_match_reference(frame, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("abé😀", k=rng.randint(0, 24))) for _ in range(1500)]
    pairs = [
        sorted([text, apply_random_edits(text, rng.randint(0, 6), rng)], key=len)
        for text in texts
    ]
    a, b = col("a"), col("b")
    index_keys = F.slice(segment_keys(a, max_edits), 1, max_edits + 1)
    result_df = frame("a string, b string", pairs).select(
        a,
        b,
        banded_edit_distance(a, b, max_edits),
        banded_edit_distance(b, a, max_edits),
        arrays_overlap(index_keys, segment_keys(b, max_edits)),
        passes_parity_filter(bigram_parity(a), bigram_parity(b), max_edits),
    )
    for (
        shorter,
        longer,
        distance_ab,
        distance_ba,
        keys_overlap,
        passes_filter,
    ) in result_df.collect():
        distance = edit_distance(shorter, longer)
        assert distance_ab == distance_ba == min(distance, max_edits + 1)
        assert distance > max_edits or (
            passes_filter and (keys_overlap or len(shorter) <= 2 * max_edits)
        )


def test_wordwise_distance_is_upper_bound_and_exact_for_in_word_edits(frame):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab😀  ", k=rng.randint(0, 24))) for _ in range(500)]
    pairs = [(text, apply_random_edits(text, rng.randint(0, 4), rng)) for text in texts]
    edited_pair = ("one two three four", "one too three fours")
    a, b = col("a"), col("b")
    result_df = frame("a string, b string", [*pairs, edited_pair]).select(
        a, b, wordwise_distance_bound(a, b)
    )
    bounds = {(first, second): bound for first, second, bound in result_df.collect()}
    assert all(bound >= edit_distance(*pair) for pair, bound in bounds.items())
    assert bounds[edited_pair] == 2


def test_within_edit_distance_matches_reference_across_thresholds(frame):
    # Synthetic strings with random edits; small alphabets produce matching runs on many diagonals.
    rng, expected = random.Random(4), []
    for alphabet in ["a", "ab", "ab😀 ", "abcdefghé  "] * 150:
        text, unrelated = (
            "".join(rng.choices(alphabet, k=rng.randint(0, 70))) for _ in range(2)
        )
        other = (
            unrelated
            if rng.random() < 0.2
            else apply_random_edits(text, rng.randint(0, 9), rng)
        )
        distance = edit_distance(text, other)
        for edits in {0, max(distance - 1, 0), distance, distance + 3}:
            is_match = distance <= edits
            expected += [(text, other, edits, is_match), (other, text, edits, is_match)]
    df = frame("a string, b string, edits int", [row[:3] for row in expected])
    assert_rows(df.select("*", within_edit_distance(*map(col, df.columns))), expected)


def test_long_line_with_few_edits_avoids_quadratic_runtime(frame):
    # A synthetic line whose words are misaligned by five inserted characters.
    line = generate_text(1, 60_000)
    other = f"X {line[:100]}X{line[100:3000]}X{line[3000:200_000]}X{line[200_000:]}"
    df = frame(
        "a string, b string, edits int", [(line, other, n) for n in (4, 5, 1000)]
    )
    start_time = time.monotonic()
    result_df = df.select("edits", within_edit_distance(*map(col, df.columns)))
    assert_rows(result_df, [(4, False), (5, True), (1000, True)])
    assert time.monotonic() - start_time < 60


def deduplicate_lines_reference(texts, rules):
    def is_duplicate(line, earlier):
        if min(len(line), len(earlier)) < rules.min_chars_for_edits:
            return line == earlier
        max_edits = max(
            rules.max_edits, min(len(line), len(earlier)) // rules.chars_per_edit
        )
        return (
            abs(len(line) - len(earlier)) <= max_edits
            and edit_distance(line, earlier) <= max_edits
        )

    seen = set()
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            has_word = WORD.search(line)
            if not (has_word and any(is_duplicate(line, earlier) for earlier in seen)):
                kept_lines.append(line)
            if has_word:
                seen.add(line)
        yield "\n".join(kept_lines)


def test_deduplicated_texts_match_brute_force(documents, hot_groups, monkeypatch):
    monkeypatch.setattr("eventloom.llm.line_dedup.LINES_PER_TILE", 4)
    rng = random.Random(3)
    base_lines = [generate_text(seed, seed) for seed in range(1, 9)] + [
        " " * 30,
        "",
        "a" * 26,
    ]

    def generate_line():
        return apply_random_edits(
            rng.choice(base_lines), rng.choice([0, 1, 2, 3, 4, 5]), rng
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(70)
    ]
    expected = list(enumerate(deduplicate_lines_reference(texts, LineDedupRules())))
    assert_rows(
        remove_repeated_lines(documents(enumerate(texts))),
        documents(expected).collect(),
    )


def test_removes_long_near_duplicates_with_few_replaced_words(documents):
    # The paragraphs and word replacements are synthetic.
    def replace_words(line, *positions):
        return " ".join(
            "XXXXX" if i in positions else word for i, word in enumerate(line.split())
        )

    short = generate_text(1, 30)
    medium = generate_text(2, 110)
    long = generate_text(3, 600)
    unique_lines = [short, medium, long, replace_words(short, 0, 5, 10, 20)]
    duplicates = [
        replace_words(short, 15),
        replace_words(medium, 0, 70),
        replace_words(long, *range(0, 600, 40)),
    ]
    result_df = remove_repeated_lines(
        documents(enumerate(unique_lines + duplicates)), drop_emptied=True
    )
    assert_rows(result_df, documents(enumerate(unique_lines)).collect())


def test_length_scaled_edit_threshold_matches_brute_force(documents, hot_groups):
    # Synthetic lines at length-band boundaries, edited up to and just past their threshold.
    rng, texts = random.Random(5), []
    for length in (58, 59, 60, 61, 79, 80, 119, 120, 179, 180, 379):
        line = generate_text(length, length)[:length]
        max_edits = max(2, length // 20)
        texts += [
            line,
            "X" * max_edits + line,
            apply_random_edits(line, max_edits + 1, rng),
        ]
        for edits, marker, n_removed in [
            (max_edits, "😀", 0),
            (max_edits, "Y", 1),
            (max_edits + 1, "Z", 1),
        ]:
            chars = list(line)
            for i in reversed(range(edits)):
                position = i * (length // (max_edits + 1)) + 7
                chars[position : position + n_removed] = marker
            texts.append("".join(chars))
    rng.shuffle(texts)
    expected = list(enumerate(deduplicate_lines_reference(texts, LineDedupRules())))
    assert_rows(
        remove_repeated_lines(documents(enumerate(texts))),
        documents(expected).collect(),
    )


@pytest.mark.parametrize("lengths", [(62, 68, 70, 85, 88, 108), (100,)])
def test_multi_pass_join_finds_all_duplicates_with_or_without_spaces(
    documents, monkeypatch, lengths
):
    monkeypatch.setattr(long_lines, "MIN_CHARS_PER_PASS", 1)
    monkeypatch.setattr(long_lines, "PASSES", 3)
    # Synthetic lines with no, few and many spaces, edited up to and just past their threshold.
    rng, texts = random.Random(9), []
    for length in lengths * (6 // len(lengths)):
        for spaces in (0, 1, 2, 4):
            line = "".join(rng.choices("abcdefgé😀" + " " * spaces, k=length))
            texts += [line, line.replace(" ", "", length // 20)]
            texts += [
                apply_random_edits(line, length // 20 + extra_edits, rng)
                for extra_edits in (0, 1)
            ]
    rng.shuffle(texts)
    expected = list(enumerate(deduplicate_lines_reference(texts, LineDedupRules())))
    assert_rows(
        remove_repeated_lines(documents(enumerate(texts))),
        documents(expected).collect(),
    )


def test_pass_sizes_are_balanced_under_skew():
    chars_by_band = {band: 10**9 for band in range(20)} | {7: 10**11}
    passes = list(long_lines._plan_passes(chars_by_band))
    sizes = [
        sum(chars_by_band[band] for band in join_pass.bands) / join_pass.parts
        for join_pass in passes
    ]
    assert sum(sizes) == pytest.approx(sum(chars_by_band.values()))
    assert max(sizes) <= 1.5 * sum(sizes) / long_lines.PASSES


def test_near_duplicate_cluster_generates_few_candidate_pairs(documents, monkeypatch):
    candidate_dfs = []
    rank_candidates = long_lines._in_order_of_promise
    monkeypatch.setattr(
        long_lines,
        "_in_order_of_promise",
        lambda *args: candidate_dfs.append(args[0]) or rank_candidates(*args),
    )
    texts = [f"{generate_text(1, 60)} {n:03d}" for n in range(400)]
    result_df = remove_repeated_lines(documents(enumerate(texts)), drop_emptied=True)
    assert_rows(result_df, documents([(0, texts[0])]).collect())
    assert candidate_dfs[0].count() < len(texts)


@pytest.fixture
def listed_pairs(monkeypatch):
    """Return a function that counts long-line candidate pairs from the latest deduplication run."""
    candidate_dfs = []
    rank_candidates = long_lines._in_order_of_promise
    monkeypatch.setattr(
        long_lines,
        "_in_order_of_promise",
        lambda *args: candidate_dfs.append(args[0]) or rank_candidates(*args),
    )
    return lambda: candidate_dfs[-1].count()


def test_cluster_beyond_edit_threshold_generates_few_candidate_pairs(
    documents, listed_pairs
):
    # Synthetic lines: a shared prefix plus a permutation of 60 characters. A few get edited copies.
    rng = random.Random(6)
    prefix = generate_text(1, 30)
    suffix = generate_text(2, 30)[:60]
    unique_lines = [
        f"{prefix} {''.join(rng.sample(suffix, len(suffix)))}" for _ in range(300)
    ]
    duplicates = [apply_random_edits(text, 5, rng) for text in unique_lines[::20]]
    result_df = remove_repeated_lines(
        documents(enumerate(unique_lines + duplicates)), drop_emptied=True
    )
    assert_rows(result_df, documents(enumerate(unique_lines)).collect())
    assert listed_pairs() < len(unique_lines)


def test_finds_all_duplicates_within_and_across_clusters(
    documents, hot_groups, monkeypatch
):
    def assign_clusters_by_hash(lines_df, *_):
        cluster_id = pmod(F.hash("digest"), lit(4)).cast("long")
        typicality = F.hash("line")
        labels_df = lines_df.select(
            "number", least(cluster_id, lit(2)).alias("crowd"), typicality
        )
        return labels_df.toDF("number", "crowd", "typical").filter("crowd > 0")

    monkeypatch.setattr(long_lines, "_crowds", assign_clusters_by_hash)
    monkeypatch.setattr(long_lines, "LINES_PER_TILE", 3)
    # Synthetic lines at the boundary of two length bands, edited up to and past their threshold.
    rng = random.Random(7)
    base_lines = [
        generate_text(1, 30)[:87],
        generate_text(2, 30)[:69],
        generate_text(3, 30).replace(" ", "")[:70],
    ]
    texts = [
        apply_random_edits(line, rng.randint(1, 5), rng) for line in base_lines * 20
    ]
    texts += [apply_random_edits(text, 3, rng) for text in texts[::2]]
    rng.shuffle(texts)
    expected = list(enumerate(deduplicate_lines_reference(texts, LineDedupRules())))
    assert_rows(
        remove_repeated_lines(documents(enumerate(texts))),
        documents(expected).collect(),
    )


def test_lines_sharing_only_a_prefix_are_not_candidates(documents, listed_pairs):
    # Synthetic equal-length lines, too few to form a cluster; each suffix uses a different letter.
    texts = [generate_text(1, 10) + f" {letter * 5}" * 6 for letter in "etaonisr"]
    df = documents(enumerate(texts))
    assert_rows(remove_repeated_lines(df), df.collect())
    assert listed_pairs() == 0


def test_char_count_filter_has_no_false_negatives(frame):
    # Synthetic strings with random edits, long enough for the character counts to wrap around.
    rng, rows = random.Random(1), []
    for alphabet in ["e", "et", "e😀 x", " etaonisré😀x"] * 200:
        text, edits = "".join(
            rng.choices(alphabet, k=rng.randint(0, 900))
        ), rng.randint(0, 40)
        rows.append(
            (text, apply_random_edits(text, edits % 4, rng, alphabet), edits % 4)
        )
        rows.append((text + rng.choice(alphabet) * edits, text, edits))
    a = col("a")
    b = col("b")
    edits = col("edits")
    counts = (char_counts(text, F.length(text)) for text in (a, b))
    passes_filter = passes_count_filter(*counts, F.length(b) - F.length(a), edits)
    assert frame("a string, b string, edits int", rows).filter(
        passes_filter
    ).count() == len(rows)


def test_segment_offsets_match_regex_reference(frame):
    lines = [
        generate_text(n_words, n_words) for n_words in (40, 300, 550, 600, 650, 2000)
    ]
    result_df = long_lines._with_segments(frame("line string", zip(lines)), 20).select(
        "line", "starts"
    )
    expected = {
        line: [match.start() for match in re.finditer(".{4} .{9}", line)]
        for line in lines
    }
    assert dict(result_df.collect()) == expected


def test_segment_offsets_match_regex_reference_for_edge_cases(frame):
    # Synthetic lines with runs of spaces, plus one whose long suffix has no space to stop a search.
    rng = random.Random(10)
    lines = [
        "".join(rng.choices("a\r😀 ", k=length)) for length in range(300, 4000, 97)
    ]
    lines.append(" " * 900_000 + "x" * 300_000)
    start_time = time.monotonic()
    result_df = long_lines._with_segments(frame("line string", zip(lines)), 20).select(
        "line", "starts"
    )
    expected = {
        line: [match.start() for match in re.finditer(".{4} .{9}", line)]
        for line in lines
    }
    assert dict(result_df.collect()) == expected
    assert time.monotonic() - start_time < 60


def test_probe_keys_per_band_do_not_exceed_estimate(frame):
    # Synthetic lines with no, few and many spaces, and with all their spaces at one end.
    rng, texts = random.Random(11), []
    for length in range(60, 400, 7):
        texts += [
            "".join(rng.choices("abcdefg😀" + " " * n, k=length)) for n in (0, 1, 4)
        ]
        texts.append(" " * (length // 2) + "x" * (length // 2))
    lines_df = long_lines._with_segments(frame("line string", zip(texts)), 20)
    chars_by_band, estimated_key_counts = long_lines._compute_band_sizes(lines_df, 20)
    probes_df = long_lines._build_segment_entries(
        long_lines._explode_candidate_bands(lines_df, 20), 20, 60, seeks=True
    )
    key_counts = dict(probes_df.groupBy("band").count().collect())
    assert sum(chars_by_band.values()) == sum(map(len, texts))
    assert all(key_counts[band] <= estimated_key_counts[band] for band in chars_by_band)


@pytest.mark.parametrize("keys_fit", [True, False])
def test_uses_sort_merge_join_only_above_hash_join_key_limit(
    frame, monkeypatch, keys_fit
):
    match_dfs, find_matches = [], long_lines._matches
    monkeypatch.setattr(
        long_lines,
        "_matches",
        lambda *args: match_dfs.append(find_matches(*args)) or match_dfs[-1],
    )
    if not keys_fit:
        monkeypatch.setattr(long_lines, "MAX_HASHED_KEYS", 1)
    texts = [generate_text(1, 40), generate_text(2, 40), f"X {generate_text(1, 40)}"]
    lines_df = frame("place int, line string", enumerate(texts)).withColumn(
        "digest", col("place")
    )
    assert_rows(long_lines.find_near_duplicate_long_lines(lines_df, 20, 60), [(2,)])
    plan = match_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert ("ShuffledHashJoin [bucket" in plan) == keys_fit
    assert ("SortMergeJoin [bucket" in plan) != keys_fit


def test_finds_duplicates_in_two_input_scans(spark, frame):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    short = generate_text(1, 20)[:40]
    long = generate_text(2, 40)
    rows = [(1, f"{short}\n{long}"), (2, f"X{short}\nX{long}\n{long}")]
    df = frame("doc_id bigint, text string", rows)
    result_df = line_dedup.find_repeated_lines(df.mapInArrow(count_rows, df.schema))
    duplicates = sorted(
        (r.document.doc_id, r.line_number, r.is_exact) for r in result_df.collect()
    )
    assert duplicates == [(2, 0, False), (2, 1, False), (2, 2, True)]
    assert rows_read.value == 2 * len(rows)


def test_line_in_many_pairs_is_broadcast_once(spark):
    def iter_broadcast_row_counts(node):
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply("numOutputRows").value()
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_broadcast_row_counts(node.plan())
        else:
            for i in range(node.children().size()):
                yield from iter_broadcast_row_counts(node.children().apply(i))

    lines_df = spark.range(1000).selectExpr("id as number", "-id as place")
    pairs_df = spark.range(2500).selectExpr("id % 50 as number", "id div 50 as other")
    joined_df = long_lines._join_pair_column(pairs_df, lines_df, "place")
    actual = sorted(
        (r.number, r.other, r.place, r.other_place) for r in joined_df.collect()
    )
    assert actual == [(a, b, -a, -b) for a in range(50) for b in range(50)]
    assert (
        max(
            iter_broadcast_row_counts(
                joined_df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        == 50
    )


def test_both_sides_of_pair_join_share_one_scan(spark):
    lines_df = spark.range(100).selectExpr("id as number", "-id as place")
    pairs_df = spark.range(20).selectExpr("id as number", "id + 1 as other")
    joined_df = long_lines._join_pair_column(pairs_df, lines_df, "place")
    assert_rows(joined_df, [(n, n + 1, -n, -n - 1) for n in range(20)])
    final_plan = (
        joined_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert final_plan.count("Range (0, 100") == 1


def test_line_lookup_skips_broadcast_above_limit(spark, monkeypatch):
    monkeypatch.setattr(long_lines, "MAX_BROADCAST_LINES", 9)
    result_df = long_lines._filter_lines_by_number(
        spark.range(99).toDF("number"), spark.range(10).toDF("number")
    )
    assert sorted(row.number for row in result_df.collect()) == list(range(10))
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_identical_rows_in_cluster_do_not_self_match(documents, monkeypatch):
    monkeypatch.setattr(long_lines, "SAMPLE_EVERY", 1)
    df = documents([(1, generate_text(1, 60))] * 5)
    assert_rows(remove_repeated_lines(df), df.collect())


def test_splits_oversized_buckets_without_missing_duplicates(documents, monkeypatch):
    rng = random.Random(8)
    bucket_dfs = []
    verify_candidates = line_dedup._close_to_earlier
    monkeypatch.setattr(line_dedup, "MAX_BUCKET_LINES", 25)
    monkeypatch.setattr(
        line_dedup,
        "_close_to_earlier",
        lambda *args: bucket_dfs.append(args[0]) or verify_candidates(*args),
    )

    def generate_field():
        return "".join(rng.choices("012345😀", k=rng.randint(3, 4)))

    texts = [
        f"Order number {generate_field()}{generate_field()} has been sent"
        for _ in range(100)
    ]
    texts += [
        f"{generate_field()} wrote to the list on day {generate_field()}"
        for _ in range(100)
    ]
    texts += [apply_random_edits(text, 2, rng) for text in texts[::10]]
    expected = list(enumerate(deduplicate_lines_reference(texts, LineDedupRules())))
    assert_rows(
        remove_repeated_lines(documents(enumerate(texts))),
        documents(expected).collect(),
    )
    assert bucket_dfs[0].agg(F.max("bucket_size")).first()[0] <= 25


def test_handles_null_empty_duplicate_and_large_documents(documents):
    line = generate_text(1, 8)
    long_line = generate_text(2, 20_000)
    df = documents(
        [
            *[(1, f"{line}\n{long_line}")] * 2,
            (None, f"{line}\na line of its own"),
            (6, f"{line}\nshort"),
            (7, f"{line}\nshort\n "),
            (2, f"{line}\n"),
            (3, f"x{long_line}y\nend\nof the long one"),
            (4, None),
            (5, ""),
        ]
    )
    expected = [(1, f"{line}\n{long_line}")] * 2
    expected += [
        (None, "a line of its own"),
        (3, "end\nof the long one"),
        (4, None),
        (5, ""),
    ]
    expected += [(6, "short")]
    assert_rows(
        remove_repeated_lines(df, drop_emptied=True), documents(expected).collect()
    )


def test_removes_exact_duplicates_regardless_of_length(documents):
    rows = [(1, "Share\nx\n\nx\n"), (2, "Share\nShares\n\nLog in"), (3, "Log in\nx")]
    expected = [(1, "Share\nx\n\n"), (2, "Shares\n\nLog in"), (3, "")]
    assert_rows(remove_repeated_lines(documents(rows)), documents(expected).collect())


def test_only_lines_with_a_word_are_eligible_for_deduplication(frame):
    lines = [
        "😀" * 9,
        "😀" * 10,
        " \t\r\x0b\x0c" * 2,
        " " * 9 + "x",
        "\u2028" * 10,
        "x",
        "",
    ]
    result_df = frame("line string", zip(lines)).select(
        "line", LineDedupRules().counts(col("line"))
    )
    assert_rows(result_df, [(line, bool(WORD.search(line))) for line in lines])


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_lines(documents([])).isEmpty()
