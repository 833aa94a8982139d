"""Vectorised computation of hashed word shingle sets for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier, the fractional part of the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lower-cased first. A text with fewer than ``width`` words yields one shingle
    containing all of them, and a text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero-pad each text so that its shingles never cross into the next text.
    offsets = np.concatenate([[0], np.cumsum(word_counts + width)])
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(np.arange(len(word_counts)) * width, word_counts)
    ] = word_hashes

    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles ^= padded[shift : shift + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    return [
        distinct(shingles[start : start + count])
        for (start, _), count in zip(
            pairwise(offsets.tolist()), shingle_counts.tolist()
        )
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows in the sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hash_by_code = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Filter out the empty strings produced by leading or trailing whitespace.
    codes = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hash_by_code[codes[is_word]], np.bincount(text_indices, minlength=len(texts))
