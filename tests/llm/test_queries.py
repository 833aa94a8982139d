"""Tests for the LLM queries and the corpus pipeline on the standard tables."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from eventloom.llm import queries, queries_sql
from eventloom.runtime import checkpoint
from tests.comparison import assert_matches_sql
from tests.llm.texts import generate_text


@pytest.fixture(scope="module")
def texts(standard_tables):
    table = pq.read_table(f"{standard_tables}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_quality_metrics_match_sql(spark, standard_tables):
    verdicts_df = queries.quality_verdicts(spark, standard_tables)
    metrics_df = verdicts_df.select(verdicts_df.columns[:7])
    assert_matches_sql(metrics_df, queries_sql.TEXT_MEASURES_SQL, standard_tables)
    assert verdicts_df.filter("kept and base_failed").isEmpty()


def test_exact_duplicates_match_sql(spark, standard_tables):
    result_df = queries.exact_duplicates(spark, standard_tables)
    assert_matches_sql(result_df, queries_sql.EXACT_DUPLICATES_SQL, standard_tables)


def test_near_duplicates_match_sql(spark, standard_tables):
    result_df = queries.near_duplicates(spark, standard_tables)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATES_SQL, standard_tables)


def test_main_texts_match_article_elements(spark, standard_tables):
    actual = {
        row.page_id: row.text
        for row in queries.main_texts(spark, standard_tables).collect()
    }
    for page in pq.read_table(f"{standard_tables}/pages.parquet").to_pylist():
        (article,) = re.findall("(?s)<article>(.*)</article>", page["html"])
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        assert actual[page["page_id"]] == "\n\n".join(filter(None, blocks))


def test_packed_pieces_cover_all_tokens_with_low_padding_overhead(
    spark, standard_tables, texts
):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_BPE_FILE))
    ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for n, t in texts.items()
    }
    pieces = queries.packed_pieces(spark, standard_tables).collect()
    for piece in pieces:
        tokens = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens),
            len(ids[piece.doc_id]),
        )
        assert piece.offset + piece.length <= 1024
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert 1024 * len({piece.sequence_id for piece in pieces}) < 1.02 * total_tokens


def test_packing_writes_padded_sequences(documents, tmp_path):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_BPE_FILE))
    texts = {
        None: generate_text(1, 30),
        1: generate_text(2, 700),
        2: "",
        3: generate_text(3, 90),
    }
    ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 0]
        for n, t in texts.items()
    }
    out_dir = str(tmp_path / "sequences")
    pieces = (
        queries.packing_layout(documents(texts.items()), out_dir)
        .orderBy("offset")
        .collect()
    )
    sequences = pq.read_table(out_dir).to_pylist()
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(
        map(len, ids.values())
    )
    for sequence in sequences:
        seq_pieces = (
            piece for piece in pieces if piece.sequence_id == sequence["sequence_id"]
        )
        tokens = [
            i for p in seq_pieces for i in ids[p.doc_id][p.start : p.start + p.length]
        ]
        padding = [] if len(tokens).bit_count() == 1 else [0] * (1024 - len(tokens))
        assert np.frombuffer(sequence["ids"], "<u4").tolist() == tokens + padding


def test_piece_ids_match_sentencepiece(spark, standard_tables, texts):
    reference = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    ids_df = (
        queries.piece_ids(spark, standard_tables)
        .filter("is_lossless")
        .select("doc_id", "ids")
    )
    assert dict(ids_df.collect()) == {
        n: reference.encode(text) for n, text in texts.items()
    }


def test_each_pipeline_stage_takes_effect(spark, documents):
    first = generate_text(1, 300)
    second = generate_text(2, 80)
    footer = generate_text(3, 6)
    rows = [
        (1, f"{first}\n{footer}"),
        (1, f"{first}\n{footer}"),
        (2, None),
        # Dummy password used only in this test.
        (None, f"{second} password=hunter22\n{footer}!"),
        (4, f"{first} and some more words"),
        (5, first),
        (6, f"{first} {generate_text(4, 40)}"),
    ]
    df = documents(rows).withColumns(
        {"source": lit(None), "n_chars": lit(-1).cast("long")}
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = checkpoint(stage(spark, df, ""))
        assert result_df.dtypes == df.dtypes
        df = result_df
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in df.collect()))
    assert doc_ids_by_stage == [[0, 1, 1, 4, 5, 6], [0, 1, 1, 6], [0, 1], [0, 1]]
    expected = [f"{first}\n{footer}", f"{second} password=[SECRET]"]
    assert set(df.select("text", "n_chars").collect()) == {
        (t, len(t)) for t in expected
    }


def test_pipeline_packs_most_documents_without_duplicates(
    spark, standard_tables, texts
):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, standard_tables).collect()
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.6 * len(texts)
    )


def test_pipeline_handles_empty_table(spark, frame, tmp_path):
    empty_df = frame(
        "doc_id bigint, text string, lang string, source string, n_chars bigint", []
    )
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
