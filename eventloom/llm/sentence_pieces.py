"""Encode documents to SentencePiece ids with streaming Viterbi, and decode ids back to text.

The ``sentencepiece`` package is used only for normalisation. Documents are encoded per partition,
with no shuffle. The model file is read on the driver and broadcast to the executors.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from eventloom.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    encode_by_word,
    split_ranges_by_size,
    split_text_batches,
)
from eventloom.llm.expressions import sanitise_text
from eventloom.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    SentencePieceModel,
)
from eventloom.llm.viterbi_batch import BatchViterbi

# Larger batches have a higher proportion of duplicate words.
TEXT_BYTES_PER_BATCH = 32 << 20
UNKNOWN_SURFACE = " ⁇ "

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, is_lossless boolean"
_DECODED_SCHEMA = "doc_id bigint, text string"


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Tokenise each document's full ``text`` and return ``doc_id``, ``ids`` and ``is_lossless``.

    ``is_lossless`` is true if the ids decode back to the text; normalisation or unknown characters
    may prevent this. Null or empty text yields no tokens. Duplicate rows and null document ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    model_broadcast = _broadcast_model(documents, model_file)
    schema = arrow_schema(_ENCODED_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieceCodec(SentencePieceModel(**model_broadcast.value))
        for batch in split_text_batches(batches, TEXT_BYTES_PER_BATCH):
            for row_offset, ids in codec.encode(batch["text"]):
                rows = batch.slice(row_offset, len(ids))
                is_lossless = pc.equal(codec.decode(ids), rows["text"])
                yield pa.record_batch([rows["doc_id"], ids, is_lossless], schema=schema)

    texts = documents.select(
        col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null or empty arrays decode to empty text. Control ids are skipped, null and out-of-vocabulary
    ids decode as the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded, model_file)
    schema = arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = SentencePieceCodec(SentencePieceModel(**model_broadcast.value))
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["ids"].offsets.to_numpy(), SLICE_BYTES // 4
            ):
                rows = batch.slice(start, end - start)
                yield pa.record_batch(
                    [rows["doc_id"], codec.decode(rows["ids"])], schema=schema
                )

    ids = coalesce(col("ids").try_cast("array<int>"), array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    model = SentencePieceModel.parse(Path(model_file).read_bytes())
    return df.sparkSession.sparkContext.broadcast(vars(model))


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: SentencePieceModel) -> None:
        self._model = model

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray]]:
        """Yield ``(row_offset, ids)`` for consecutive chunks of ``texts``."""
        normalised = (
            self._normaliser.normalize(text.as_py()).encode() for text in texts
        )
        return encode_by_word(
            pa.array(normalised, pa.string()), self._word_starts, self._viterbi.encode
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._model.pieces)
        unk_id = self._model.kinds.index(UNKNOWN)
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        flat_ids = np.where((flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, unk_id)
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()

        # Strip the dummy prefix space added by encoding from each text's first non-control piece.
        visible_indices = np.flatnonzero(self._is_visible[flat_ids])
        for start, end in pairwise(np.searchsorted(visible_indices, offsets).tolist()):
            if start < end:
                flat_ids[visible_indices[start]] += vocab_size
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(flat_ids)), b""
        )
        return pa.array(map(_decode_utf8, text_bytes.to_pylist()), pa.string())

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.serialized)

    @cached_property
    def _viterbi(self) -> BatchViterbi:
        return BatchViterbi(self._model)

    @cached_property
    def _pieces_span_words(self) -> bool:
        pieces = self._model.ids_of(NORMAL)
        return SPACE_SYMBOL not in pieces or any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in pieces
        )

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Boolean lookup table of in-vocabulary ASCII byte pairs that occur in no piece."""
        pieces = self._model.ids_of(NORMAL)
        has_byte_fallback = BYTE in self._model.kinds
        is_known = np.array(
            [c < 128 and (has_byte_fallback or chr(c) in pieces) for c in range(256)]
        )
        can_split = np.outer(is_known, is_known)
        vocab_bytes = np.frombuffer(SPACE_SYMBOL.join(pieces).encode(), np.uint8)
        can_split[vocab_bytes[:-1], vocab_bytes[1:]] = False
        return can_split

    @cached_property
    def _is_visible(self) -> np.ndarray:
        return np.array(self._model.kinds) != CONTROL

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface bytes of all pieces, followed by their variants without the dummy prefix."""
        model = self._model
        dummy_prefix = SPACE_SYMBOL if self._model.adds_space else ""
        pieces = [
            *model.pieces,
            *(piece.removeprefix(dummy_prefix) for piece in model.pieces),
        ]
        return pa.array(map(_get_surface_bytes, pieces, 2 * model.kinds), pa.binary())

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of boundaries that no piece can cross, mostly at spaces and commas."""
        is_start = np.zeros(len(data), bool)
        if not self._pieces_span_words:
            first, second, third = SPACE_SYMBOL.encode()
            is_start[:-2] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        is_start[1:] |= self._never_joined[data[:-1], data[1:]]
        return is_start


def _get_surface_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: UNKNOWN_SURFACE}
        .get(kind, piece.replace(SPACE_SYMBOL, " "))
        .encode()
    )


def _decode_utf8(spelled: bytes) -> str:
    try:
        return spelled.decode()
    except UnicodeDecodeError:
        escaped = codecs.decode(spelled, errors="surrogateescape")
        return escaped.translate(dict.fromkeys(range(0xDC80, 0xDD00), "�"))
