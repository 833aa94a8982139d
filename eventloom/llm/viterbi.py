"""Streaming Viterbi tokenization that emits token IDs before the input ends.

Each character boundary stores one backpointer: the last piece of the best path to it. Only
boundaries within one piece length of the current position can still be extended. Once their paths
converge at one boundary, later input cannot change the IDs before it, so those IDs are emitted.
Divergent paths, as can occur in a long run of one character, are buffered until they converge.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so
summing them is meaningless. However, the BPE output is the only path in which every adjacent pair
of pieces is valid. Treating each transition as either zero-cost or forbidden therefore lets the
same search reproduce the BPE token IDs exactly.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise

from eventloom.llm.piece_model import BYTE, NORMAL, UNKNOWN, SentencePieceModel

# Subtracted from the lowest piece score to score an unknown character in a unigram model.
UNKNOWN_PENALTY = 10.0
_CACHE_ENTRIES = 1 << 18


class StreamingViterbi:
    """Encodes a stream of normalised text using a SentencePiece model."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._ids = model.ids_of(NORMAL)
        self._scores = {piece: model.scores[i] for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._byte_ids = {
            int(piece[1:-1], 16): i for piece, i in model.ids_of(BYTE).items()
        }
        self._is_bpe = model.is_bpe
        self.max_piece_length = max(map(len, self._ids))

        prefixes = {piece[:end] for piece in self._ids for end in range(len(piece))}
        self.advance = lru_cache(_CACHE_ENTRIES)(
            partial(_advance_suffix, self._ids, prefixes)
        )
        self.may_follow = lru_cache(_CACHE_ENTRIES)(
            partial(_is_valid_bpe_pair, self._scores)
        )

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield token IDs as soon as they are final.

        Out-of-vocabulary characters fall back to byte pieces. If the model has no byte pieces,
        consecutive unknown characters produce a single unknown ID.
        """
        ids, was_unknown = self._ids, False
        for piece in self.segment(characters):
            if piece in ids:
                yield ids[piece]
            elif self._byte_ids:
                yield from (self._byte_ids[byte] for byte in piece.encode())
            elif not was_unknown:
                yield self._unknown_id
            was_unknown = piece not in ids

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, breaking ties in favour of the longer last piece."""
        advance = self.advance
        may_follow = self.may_follow
        get_score = self._scores.get
        # The window holds a backpointer and a path score for each boundary since the last flush.
        backpointers = [""]
        path_scores = [0.0]
        tail = ""
        flush_threshold = self.max_piece_length

        for character in characters:
            tail, matches = advance(tail, character)
            if self._is_bpe:
                for best_piece in matches:
                    if may_follow(backpointers[-len(best_piece)], best_piece):
                        break
            else:
                scores = [
                    path_scores[-len(p)] + get_score(p, self._unknown_score)
                    for p in matches
                ]
                path_scores.append(max(scores))
                best_piece = matches[scores.index(path_scores[-1])]
            backpointers.append(best_piece)

            if len(backpointers) > flush_threshold:
                convergence_point = _find_convergence_point(backpointers, len(tail))
                yield from _backtrack_path(backpointers, convergence_point)
                del backpointers[:convergence_point], path_scores[:convergence_point]
                flush_threshold = 2 * len(backpointers) + self.max_piece_length
        yield from _backtrack_path(backpointers, len(backpointers) - 1)


def _advance_suffix(
    pieces: Collection[str], unfinished: Collection[str], tail: str, character: str
) -> tuple[str, tuple[str, ...]]:
    """Return the longest suffix that is a proper prefix of a piece, and the pieces ending here."""
    text = tail + character
    suffixes = [text[start:] for start in range(len(text) + 1)]
    matches = (*(piece for piece in suffixes[:-2] if piece in pieces), character)
    return next(suffix for suffix in suffixes if suffix in unfinished), matches


def _is_valid_bpe_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether BPE tokenizes ``left + right`` into exactly these two pieces."""
    symbols = list(left + right)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols == ([left, right] if left else [right])


def _find_convergence_point(backpointers: list[str], suffix_length: int) -> int:
    """Return the latest boundary shared by all paths that can still be extended."""
    active = set(range(len(backpointers) - 1 - suffix_length, len(backpointers)))
    while len(active) > 1:
        latest = max(active)
        active.remove(latest)
        active.add(latest - len(backpointers[latest]))
    return active.pop()


def _backtrack_path(backpointers: list[str], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return pieces[::-1]
