from __future__ import annotations

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from farelane.llm import queries
from farelane.llm.piece_coding import decode, encode
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    random_text,
    read_column_by_key,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def texts(library):
    rng = random.Random(5)
    random_token_texts = [
        library.decode(rng.choices(range(259, 32_000), k=200)) for _ in range(30)
    ]
    repetitive_texts = [
        "".join(rng.choices(["a", "b", "-", "=", " "], k=300)) for _ in range(10)
    ]
    character_runs = [
        f"x{character * count}y{character * count}"
        for character in " a-"
        for count in range(1, 40)
    ]
    return dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_token_texts,
                *repetitive_texts,
                *character_runs,
                random_text(rng, 50_000),
                random_text(rng, 800).replace(" ", ""),
            ]
        )
    )


def test_encoding_matches_sentencepiece_and_round_trips(
    spark, piece_model, library, texts
):
    decoded_df = decode(
        encode(make_documents_df(spark, texts.items()), piece_model).drop("text"),
        piece_model,
    )
    assert collect_by_key(decoded_df) == {
        doc_id: (None if text is None else library.encode(text), text)
        for doc_id, text in texts.items()
    }


def test_unigram_segmentation_scores_match_sentencepiece(
    spark, piece_model, library, tmp_path
):
    # Reuse the same pieces and scores, appending a protobuf field that sets the model type to unigram.
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(Path(piece_model).read_bytes() + b"\x12\x02\x18\x01")
    unigram = SentencePieceProcessor(model_file=str(model_path))
    rng = random.Random(6)
    words = {doc_id: random_text(rng, 2).replace(" ", "") for doc_id in range(300)}
    token_ids = collect_by_key(
        encode(make_documents_df(spark, words.items()), str(model_path)).drop("text")
    )
    assert any(
        token_ids[doc_id] != library.encode(word) for doc_id, word in words.items()
    )
    for doc_id, word in words.items():
        assert unigram.decode(token_ids[doc_id]) == word
        assert sum(unigram.get_score(token_ids[doc_id])) == sum(
            unigram.get_score(unigram.encode(word))
        )


def test_round_trip_preserves_literal_space_marker_and_all_rows_and_columns(
    spark, piece_model
):
    docs_df = create_local_dataframe(
        spark,
        [(None, "▁a ▁ b▁", "old", 1)] * 2,
        "doc_id bigint, text string, ids string, extra int",
    )
    decoded_df = decode(encode(docs_df, piece_model), piece_model)
    assert decoded_df.columns == docs_df.columns
    assert to_sorted_tuples(decoded_df.drop("ids")) == [(None, "▁a ▁ b▁", 1)] * 2


def test_decode_handles_special_and_invalid_token_ids(spark, piece_model, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_sequences = [
        [1, word_id, 2],
        [word_id, 0],
        [word_id, None, -1, 32_000],
        [lead_byte_id, word_id],
        [],
        None,
    ]
    actual = collect_by_key(
        decode(
            create_local_dataframe(
                spark, enumerate(id_sequences), "at int, ids array<int>"
            ),
            piece_model,
        ).drop("ids")
    )
    assert actual == dict(
        enumerate(
            ["word", "word\ufffd", "word" + "\ufffd" * 3, "\ufffd word", "", None]
        )
    )


def test_empty_input(spark, piece_model):
    assert decode(
        encode(make_documents_df(spark, []), piece_model), piece_model
    ).isEmpty()


def test_query_token_ids_match_sentencepiece(spark, small_dir, library):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: (len(ids), ids, True)
        for doc_id, ids in zip(texts, library.encode([*texts.values()]), strict=True)
    }
    assert collect_by_key(queries.document_pieces(spark, small_dir)) == expected
