"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventloom.errors import InputError
from eventloom.llm.batches import encode_by_word, split_ranges_by_size, utf8_view

# Approximate number of bytes passed to the tokenizer per call.
_CALL_BYTES = 4096
# Lookup table of UTF-8 lead bytes that can start a whitespace or control character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def validate_tokenizer_definition(definition: str) -> None:
    """Reject a ``tokenizers`` definition if a word's token ids could depend on adjacent words."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    if config["normalizer"] or not splits_words or has_cross_word_tokens:
        raise InputError(
            "the tokenizer must be byte-level BPE on words, with no normaliser"
        )


def get_max_token_id(definition: str) -> int:
    """Return the highest token id in a ``tokenizers`` definition."""
    return max(Tokenizer.from_str(definition).get_vocab().values())


class ByteBpe:
    """A faster way to get the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """Yield the first row index and the token ids of each consecutive chunk of texts."""
        return encode_by_word(texts, self._word_starts, self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    @cached_property
    def _always_apart(self) -> np.ndarray:
        """Lookup table of byte pairs that always form a word boundary.

        These are a letter followed by punctuation or a newline, unless an added token joins them.
        """
        is_boundary = np.zeros((256, 256), bool)
        letters = string.ascii_letters.encode()
        delimiters = f"{string.punctuation}\n".encode()
        is_boundary[np.ix_(list(letters), list(delimiters))] = True
        for token in self._tokenizer.get_added_tokens_decoder().values():
            token_bytes = np.frombuffer(token.content.encode(), np.uint8)
            is_boundary[token_bytes[:-1], token_bytes[1:]] = False
            # Whether an added token matches can depend on the adjacent characters.
            is_boundary[:, token_bytes[:1]] = is_boundary[token_bytes[-1:]] = False
        return is_boundary

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag word starts: a space before non-whitespace, or a delimiter after a letter."""
        is_word_start = data == ord(" ")
        is_word_start[:-1] &= ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
        is_word_start[-1:] = False
        is_word_start[1:] |= self._always_apart[data[:-1], data[1:]]
        return is_word_start

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, then map the token ids back to each word by byte offset."""
        data, offsets = utf8_view(words)
        # Start a new chunk at any word that could merge with the previous one when concatenated.
        has_safe_boundary = self._word_starts(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        chunk_starts = [
            start for start, _ in split_ranges_by_size(offsets, _CALL_BYTES)
        ]
        chunk_starts = np.union1d(
            np.array(chunk_starts, np.intp), np.flatnonzero(~has_safe_boundary)
        )

        ids = [np.zeros(0, np.int32)]
        encode = self._tokenizer.encode_batch_fast
        for chunk in np.split(data, offsets[chunk_starts[1:]]):
            (encoding,) = encode([chunk.tobytes().decode()], add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)
