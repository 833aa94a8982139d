"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from eventloom.llm import jaccard_join, shingle_routing
from eventloom.llm.count_tree import CountTree
from eventloom.llm.jaccard_join import jaccard_components, deduplicate_by_component
from eventloom.llm.shingles import compute_shingle_sets
from tests.comparison import assert_rows
from tests.llm.texts import WORD, generate_text, label_connected_components


def shingles(text):
    words = WORD.findall((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def is_similar(a, b, percent=75):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def compute_reference_components(texts):
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]
    labels = label_connected_components(range(len(sets)), edges)
    degrees = Counter(n for edge in edges for n in edge)
    return [(n, len(sets[n]), labels[n], degrees[n]) for n in labels]


def make_near_duplicate_corpus():
    """Build near-duplicates around the threshold, transitive chains, and texts with a shared passage."""
    rng = random.Random(5)
    passage = generate_text(99, 30)
    texts = []
    for seed in range(8):
        words = generate_text(seed, rng.choice([12, 40, 80, 300])).split()
        for _ in range(rng.randint(2, 25)):
            variant = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                variant[rng.randrange(len(variant))] = generate_text(
                    rng.randrange(10**6), 1
                )
            texts.append(" ".join(variant[rng.randint(0, 2) :]))
    chain = generate_text(50, 200).split()
    texts += [" ".join(chain[start : start + 74]) for start in range(0, 120, 10)]
    texts += [
        f"{passage} {generate_text(100 + n, rng.choice([1, 4, 5, 30]))}"
        for n in range(40)
    ]
    texts += [
        None,
        "",
        " ",
        "A b",
        "a\nB",
        "É b",
        "é b",
        "a b c d e",
        "a b c d e f",
        "x " * 50,
    ]
    rng.shuffle(texts)
    return texts


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in make_near_duplicate_corpus()]
    assert list(map(len, compute_shingle_sets(pa.array(texts), 5))) == [
        len(shingles(t)) for t in texts
    ]


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_count_tree_prunes_without_false_negatives(percent):
    rng = np.random.default_rng(1)
    pools = [rng.integers(0, 2**64, size, np.uint64) for size in (3, 30, 200, 210, 900)]
    sets = [
        np.unique(rng.choice(pool, 2 * len(pool))) for pool in pools for _ in range(70)
    ]
    tree = CountTree(sets)
    python_sets = [set(tokens.tolist()) for tokens in sets]
    n_candidates = 0
    for query, tokens in enumerate(sets):
        expected = [
            n
            for n in range(query)
            if is_similar(python_sets[query], python_sets[n], percent)
        ]
        assert sorted(tree.similar(tokens, percent, query)) == expected
        n_candidates += len(tree.candidates(tokens, percent, query))
    assert n_candidates < len(sets) ** 2 / 6


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_components_and_degrees_match_brute_force(documents, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr("eventloom.runtime.MAX_BROADCAST_BYTES", -1)
        limits = {
            "POSTINGS_PER_BUCKET": 300,
            "SETS_PER_CELL": 4,
            "MIN_SETS_IN_BATCH": 2,
            "MIN_COMMON_SETS": 5,
            "MAX_COMMON_SHINGLES": 1000,
            "ROWS_PER_SALT": 5,
        }
        for name, value in limits.items():
            monkeypatch.setattr(shingle_routing, name, value)
    texts = make_near_duplicate_corpus()
    assert_rows(
        jaccard_components(documents(enumerate(texts))),
        compute_reference_components(texts),
    )


def test_connects_large_cluster_without_searching_all_cells(documents, monkeypatch):
    for name, value in {
        "SETS_PER_CELL": 12,
        "SETS_PER_ENVOY": 2,
        "ROWS_PER_SALT": 40,
    }.items():
        monkeypatch.setattr(shingle_routing, name, value)
    tile_row_counts = []
    original_search = jaccard_join._search

    def counting_search(texts, nodes, tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_search(texts, nodes, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_search", counting_search)
    base = generate_text(70, 64)
    cluster = [f"{base} copy{n}" for n in range(600)]
    # Each outlier matches only one cluster member, so a sampled search is unlikely to find it.
    outliers = [f"{cluster[n]} {generate_text(200 + n, 20)}" for n in range(6)]
    texts = [
        *make_near_duplicate_corpus(),
        *cluster,
        *outliers,
        f"{base} {generate_text(300, 21)}",
    ]
    result_df = jaccard_components(documents(enumerate(texts)), count_links=False)
    assert_rows(result_df, [row[:3] for row in compute_reference_components(texts)])
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 8 * len(texts)


def test_deduplication_keeps_one_row_per_component(documents):
    first = generate_text(1, 60)
    second = generate_text(2, 60)
    long_text = generate_text(3, 150_000)
    expected = [
        (1, first),
        (None, second),
        (5, long_text),
        (7, None),
        (7, None),
        (1, "other text"),
    ]
    duplicates = [
        (1, first),
        (None, first),
        (2, f"{first} more"),
        (6, f"new {long_text}"),
    ]
    df = documents([*duplicates, *expected])
    deduplicated_df = deduplicate_by_component(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(deduplicated_df, documents(expected).collect())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_empty_or_single_document_input_has_no_edges(documents, rows):
    expected = [(1, len(shingles(text)), 1, 0) for _, text in rows]
    assert_rows(jaccard_components(documents(rows)), expected)
