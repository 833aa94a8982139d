"""Tests for streaming Viterbi: parity with ``sentencepiece`` and encode/decode round trips."""

import struct
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from eventloom.llm.piece_model import NORMAL, UNKNOWN, SentencePieceModel
from eventloom.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from eventloom.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from eventloom.llm.viterbi import StreamingViterbi
from eventloom.llm.viterbi_batch import BatchViterbi
from tests.llm.texts import generate_text

# Appending these bytes to a serialized model overrides its model type with unigram.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"
TEXT_FRAGMENTS = [
    " ",
    " " * 9,
    "\n",
    "the",
    "ing",
    "a",
    "-",
    "-" * 7,
    "é",
    "日本",
    "🦑",
    "12",
    "<s>",
    "\0",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def codecs(model_file):
    serialized = Path(model_file).read_bytes()
    return SentencePieceProcessor(model_proto=serialized), SentencePieceCodec(
        SentencePieceModel.parse(serialized)
    )


def encode(codec, texts):
    return [
        ids for _, batch in codec.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]


@settings(deadline=None, max_examples=400, derandomize=True, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_bpe_ids_match_sentencepiece(codecs, texts):
    reference, codec = codecs
    assert encode(codec, texts) == [reference.encode(text) for text in texts]


def test_unigram_scores_match_sentencepiece(model_file):
    # sentencepiece sums in float32, where the model's score for a space swamps all other scores.
    extreme, moderate = (b"\x15" + struct.pack("<f", score) for score in (-1e9, -4e4))
    serialized = (
        Path(model_file).read_bytes().replace(extreme, moderate)
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    reference = SentencePieceProcessor(model_proto=serialized)
    model = SentencePieceModel.parse(serialized)
    texts = [generate_text(seed, 6).replace("é", "o") for seed in range(300)]
    assert not model.is_bpe
    for text, ids in zip(texts, encode(SentencePieceCodec(model), texts)):
        assert reference.decode(ids) == text
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(text))
        )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=60),
)
def test_early_commit_preserves_optimal_score(scores, text):
    scores = {"a": -4, "b": -5, **scores}
    piece_types = [UNKNOWN] + [NORMAL] * len(scores)
    model = SentencePieceModel(
        b"", ["?", *scores], [0, *scores.values()], piece_types, False, False
    )
    best_scores = [0]
    for end in range(1, len(text) + 1):
        suffixes = filter(text[:end].endswith, scores)
        best_scores.append(
            max(best_scores[end - len(piece)] + scores[piece] for piece in suffixes)
        )
    pieces = list(StreamingViterbi(model).segment(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_scores[-1]
    assert list(StreamingViterbi(model).encode("xyaz")) == [0, 1, 0]


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.lists(st.text("ab", max_size=12) | st.text("abx", max_size=4), max_size=20),
    st.booleans(),
)
def test_batch_viterbi_matches_streaming_viterbi(scores, words, is_bpe):
    scores = {"a": -4, "b": -5, **scores}
    piece_types = [UNKNOWN] + [NORMAL] * len(scores)
    model = SentencePieceModel(
        b"", ["?", *scores], [0, *scores.values()], piece_types, is_bpe, False
    )
    expected = [list(StreamingViterbi(model).encode(word)) for word in words]
    assert (
        BatchViterbi(model).encode(pa.array(words, pa.string())).to_pylist() == expected
    )


def test_lookahead_is_bounded_on_infinite_stream(model_file):
    viterbi = StreamingViterbi(SentencePieceModel.parse(Path(model_file).read_bytes()))
    consumed = []
    stream = (consumed.append(char) or char for char in cycle("international"))
    committed = "".join(islice(viterbi.segment(stream), 1000))
    assert len(consumed) - len(committed) <= 4 * viterbi.max_piece_length


def test_non_converging_paths_take_linear_time():
    model = SentencePieceModel(
        b"", ["?", "a", "aa"], [0, -2, -1], [UNKNOWN, NORMAL, NORMAL], False, False
    )
    assert list(StreamingViterbi(model).encode("a" * 200_001)) == [1] + [2] * 100_000


def test_documents_round_trip(documents, model_file, codecs):
    rows = [
        (1, None),
        (2, ""),
        (None, "  a 🦑\n"),
        (3, "x"),
        (3, "x"),
        (4, generate_text(1, 60_000)),
    ]
    encoded_df = encode_documents(documents(rows), model_file)
    assert encoded_df.collect() == [
        (n, codecs[0].encode(text or ""), True) for n, text in rows
    ]
    assert decode_documents(encoded_df, model_file).collect() == [
        (n, text or "") for n, text in rows
    ]
    assert not encode_documents(documents([(1, "a▁b")]), model_file).first().is_lossless
    assert decode_documents(
        encode_documents(documents([]), model_file), model_file
    ).isEmpty()


def test_decoding_special_and_invalid_ids_matches_sentencepiece(
    frame, model_file, codecs
):
    reference = codecs[0]
    word_id = reference.encode("word")[0]
    byte_id = reference.piece_to_id("<0xE3>")
    valid_sequences = [
        [1, word_id, word_id, 2],
        [word_id, byte_id, byte_id, word_id],
        [word_id, 0],
    ]
    rows = enumerate([*valid_sequences, None, [word_id, None], [word_id, 10**6]])
    actual = decode_documents(
        frame("doc_id int, ids array<int>", rows), model_file
    ).collect()
    expected = [*valid_sequences, [], [word_id, 0], [word_id, 0]]
    assert [row.text for row in actual] == [
        reference.decode(ids) if ids else "" for ids in expected
    ]
