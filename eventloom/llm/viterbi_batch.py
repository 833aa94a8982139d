"""Vectorised Viterbi tokenization for batches of words.

All paths converge at the end of a word, so a word that fits in the window needs only one
backtracking pass. These words are processed together as NumPy arrays, one character per step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventloom.llm.batches import SLICE_BYTES, split_ranges_by_size, utf8_view
from eventloom.llm.piece_model import NORMAL, SentencePieceModel
from eventloom.llm.viterbi import StreamingViterbi

# Window size per word, as a multiple of the maximum piece length.
WINDOW_PIECES = 2
# Sentinel for the backpointer at the start of a word and for out-of-vocabulary characters.
_NO_PIECE = -1
_ID_LIST_TYPE = pa.list_(pa.int32())


class BatchViterbi:
    """Encodes batches of words to the same token IDs as ``StreamingViterbi``."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._stream = StreamingViterbi(model)
        self._is_bpe = model.is_bpe
        self._ids = model.ids_of(NORMAL)
        self._pieces = np.array([*model.pieces, ""], object)
        self._lengths = np.array([len(piece) for piece in model.pieces])
        self._scores = np.array(model.scores, float)
        self._character_ids = np.full(0x110000, _NO_PIECE, np.int32)
        for piece, piece_id in self._ids.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, processing a few megabytes of input at a time."""
        ranges = split_ranges_by_size(utf8_view(words)[1], SLICE_BYTES)
        encoded = [self._encode_run(words[start:end]) for start, end in ranges]
        return pa.concat_arrays([pa.array([], _ID_LIST_TYPE), *encoded])

    def _encode_run(self, words: pa.Array) -> pa.ListArray:
        """Encode one slice, streaming words that exceed the window or have unknown characters."""
        utf32_bytes = utf8_view(words)[0].tobytes().decode().encode("utf-32-le")
        char_ids = self._character_ids[np.frombuffer(utf32_bytes, "<u4")]
        lengths = pc.utf8_length(words).to_numpy()
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        fallback = lengths > WINDOW_PIECES * self._stream.max_piece_length
        fallback[word_indices[char_ids == _NO_PIECE]] = True

        batched = self._side_by_side(
            char_ids[~fallback[word_indices]], lengths[~fallback]
        )
        streamed = (
            list(self._stream.encode(word))
            for word in words.filter(fallback).to_pylist()
        )
        indices = (
            np.where(fallback, len(batched) + np.cumsum(fallback), np.cumsum(~fallback))
            - 1
        )
        return pa.concat_arrays([batched, pa.array(streamed, _ID_LIST_TYPE)]).take(
            indices
        )

    def _side_by_side(self, char_ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Encode words in lockstep in one flat array, with a start boundary before each word."""
        ends = np.cumsum(lengths + 1) - 1
        # Each backpointer defaults to the single-character piece; a longer match may replace it.
        backpointers = np.insert(char_ids, np.cumsum(lengths) - lengths, _NO_PIECE)
        scores = np.zeros(len(backpointers))

        pos, remaining = ends - lengths, lengths
        tail_ids = np.zeros(len(lengths), np.int32)
        tails = np.array([""], object)
        while (active := remaining > 0).any():
            pos = pos[active] + 1
            remaining = remaining[active] - 1
            pair_ids, pairs = _deduplicate_pairs(
                tail_ids[active], tails, backpointers[pos], self._pieces
            )
            next_tails, matches = zip(*starmap(self._stream.advance, pairs))
            encoded_tails = pa.array(next_tails, pa.string()).dictionary_encode()
            tail_ids = encoded_tails.indices.to_numpy()[pair_ids]
            tails = encoded_tails.dictionary.to_numpy(zero_copy_only=False)
            match_ids = pa.array(
                [[self._ids[p] for p in pieces[:-1]] for pieces in matches],
                _ID_LIST_TYPE,
            )
            if self._is_bpe:
                self._take_first_allowed(backpointers, pos, match_ids.take(pair_ids))
            else:
                self._take_best_scored(
                    backpointers, scores, pos, match_ids.take(pair_ids)
                )
        return self._commit(backpointers, ends)

    def _take_first_allowed(
        self, backpointers: np.ndarray, pos: np.ndarray, matches: pa.ListArray
    ) -> None:
        match_ids = matches.values.to_numpy()
        offsets = matches.offsets.to_numpy()
        cursor, stop = offsets[:-1], offsets[1:]
        active = cursor < stop
        while active.any():
            pos = pos[active]
            cursor = cursor[active]
            stop = stop[active]
            piece_ids = match_ids[cursor]
            previous_ids = backpointers[pos - self._lengths[piece_ids]]
            pair_ids, pairs = _deduplicate_pairs(
                previous_ids, self._pieces, piece_ids, self._pieces
            )
            allowed = np.fromiter(starmap(self._stream.may_follow, pairs), bool)[
                pair_ids
            ]
            backpointers[pos[allowed]] = piece_ids[allowed]
            cursor = cursor + 1
            active = ~allowed & (cursor < stop)

    def _take_best_scored(
        self,
        backpointers: np.ndarray,
        scores: np.ndarray,
        pos: np.ndarray,
        matches: pa.ListArray,
    ) -> None:
        """Select the best-scoring pieces, trying the shortest first so longer ones win ties."""
        match_ids = matches.values.to_numpy()
        offsets = matches.offsets.to_numpy()
        scores[pos] = scores[pos - 1] + self._scores[backpointers[pos]]
        stop, cursor = offsets[:-1], offsets[1:]
        while (active := cursor > stop).any():
            pos = pos[active]
            cursor = cursor[active] - 1
            stop = stop[active]
            piece_ids = match_ids[cursor]
            new_scores = (
                scores[pos - self._lengths[piece_ids]] + self._scores[piece_ids]
            )
            is_best = new_scores >= scores[pos]
            backpointers[pos[is_best]], scores[pos[is_best]] = (
                piece_ids[is_best],
                new_scores[is_best],
            )

    def _commit(self, backpointers: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Backtrack from the end of each word to its start and return the token IDs."""
        on_path = np.zeros(len(backpointers), bool)
        boundaries = ends
        while (boundaries := boundaries[backpointers[boundaries] != _NO_PIECE]).size:
            on_path[boundaries] = True
            boundaries = boundaries - self._lengths[backpointers[boundaries]]
        offsets = np.insert(np.cumsum(on_path, dtype=np.int32)[ends], 0, 0)
        return pa.ListArray.from_arrays(offsets, backpointers[on_path])


def _deduplicate_pairs(
    left_ids: np.ndarray,
    left_vocab: np.ndarray,
    right_ids: np.ndarray,
    right_vocab: np.ndarray,
) -> tuple[np.ndarray, Iterator[tuple[str, str]]]:
    """Dictionary-encode ID pairs, returning each pair's index and the distinct string pairs."""
    pairs = pa.array(
        left_ids.astype(np.int64) * len(right_vocab) + right_ids
    ).dictionary_encode()
    left_indices, right_indices = np.divmod(
        pairs.dictionary.to_numpy(), len(right_vocab)
    )
    return pairs.indices.to_numpy(), zip(
        left_vocab[left_indices], right_vocab[right_indices]
    )
