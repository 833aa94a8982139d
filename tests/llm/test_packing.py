"""Tests for packing documents into token sequences."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventloom.errors import InputError
from eventloom.llm.byte_bpe import ByteBpe
from eventloom.llm.packing import (
    assemble_sequences,
    tokenise_and_split_documents,
    assign_pieces_to_sequences,
)
from eventloom.llm.packing_plan import (
    find_exact_fit_patterns,
    plan_windows,
    solve_pattern_counts,
)
from eventloom.llm.queries import BYTE_BPE_FILE, get_tokenizer_path
from tests.llm.texts import generate_text

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    *"the 's é я 😀 1 . <|endoftext|>".split(),
]
TEXT_FRAGMENTS += ["'", "s", ",", "<|", "endoftext", "|>"]


@pytest.fixture(scope="module")
def tokenizers():
    path = get_tokenizer_path(BYTE_BPE_FILE)
    return Tokenizer.from_file(path), ByteBpe(Path(path).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizers, texts):
    reference, byte_bpe = tokenizers
    actual = [
        ids
        for _, batch in byte_bpe.encode(pa.array(texts))
        for ids in batch.to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_pattern_counts_satisfy_kkt_conditions(seed):
    histogram = np.random.default_rng(seed).integers(0, 1000, 65) * (
        np.arange(65) > seed * 3
    )
    patterns = find_exact_fit_patterns(histogram)
    packing_matrix = np.stack(
        [np.bincount(pattern, minlength=65)[1:] for pattern in patterns], axis=1
    )
    pattern_counts = solve_pattern_counts(patterns, histogram)
    gradient = packing_matrix.T @ (packing_matrix @ pattern_counts - histogram[1:])
    assert (patterns.sum(axis=1) == 64).all() and pattern_counts.min() >= 0
    assert gradient.min() > -1e-4 and np.abs(gradient[pattern_counts > 0]).max() < 1e-4


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_assigns_every_item_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, n_windows in plan_windows(np.array([0, *counts])):
        assert n_windows > 0 and 0 < sum(pattern.elements()) <= len(counts)
        assigned_counts.update(
            {length: n_items * n_windows for length, n_items in pattern.items()}
        )
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_finds_exact_fit_missed_by_greedy_packing():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 30]] = 1000, 2000
    assert plan_windows(histogram) == [(Counter({40: 1, 30: 2}), 1000)]


@pytest.mark.parametrize("window", [100, 3001])
def test_documents_round_trip_through_packed_sequences(documents, tokenizers, window):
    texts = [generate_text(n, n * 7 % 90) for n in range(400)] + [
        None,
        generate_text(1, 50_000),
    ]
    pieces_df = tokenise_and_split_documents(
        documents(enumerate(texts)), get_tokenizer_path(BYTE_BPE_FILE), window
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, window)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assigned_df, window, 7).collect()
    }

    restored = defaultdict(list)
    for piece in assigned_df.orderBy("start").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    expected = [
        [*tokenizers[0].encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]
    assert restored == dict(enumerate(expected))

    total_tokens = sum(map(len, expected))
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences.values()) == total_tokens
    assert len(sequences) <= 1.02 * total_tokens / window + 1
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else window - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_16_bit_ids_halve_piece_size_and_preserve_sequences(documents):
    df = documents(enumerate([None, *(generate_text(n, 9 * n) for n in range(12))]))
    byte_sizes, sequences = [], []
    for short_ids in (False, True):
        pieces_df = tokenise_and_split_documents(
            df, get_tokenizer_path(BYTE_BPE_FILE), 50, 65_535, short_ids
        )
        byte_sizes.append(sum(len(piece.ids) for piece in pieces_df.collect()))
        assembled_df = assemble_sequences(
            assign_pieces_to_sequences(pieces_df, 50), 50, 70_000, short_ids=short_ids
        )
        sequences.append(sorted(assembled_df.collect()))
    assert byte_sizes[0] == 2 * byte_sizes[1] and sequences[0] == sequences[1]
    with pytest.raises(ValueError, match="16 bits"):
        tokenise_and_split_documents(
            df, get_tokenizer_path(BYTE_BPE_FILE), end_id=65_536, short_ids=True
        )


def test_duplicate_rows_and_null_ids_get_distinct_offsets(documents):
    df = documents([(1, ""), (1, ""), (None, None)])
    pieces_df = tokenise_and_split_documents(df, get_tokenizer_path(BYTE_BPE_FILE))
    assert sorted(
        assign_pieces_to_sequences(pieces_df).select("sequence_id", "offset").collect()
    ) == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_empty_input_returns_no_pieces(documents):
    assert assign_pieces_to_sequences(
        tokenise_and_split_documents(documents([]), get_tokenizer_path(BYTE_BPE_FILE))
    ).isEmpty()


def test_rejects_lossy_tokenizer(documents):
    with pytest.raises(InputError):
        tokenise_and_split_documents(
            documents([]), get_tokenizer_path("word_bpe_49k.json")
        )
