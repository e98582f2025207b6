from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm import packing, queries
from farelane.llm.packing import (
    OpenBins,
    tokenize_and_chunk,
    pack_pieces,
    build_sequences,
)
from farelane.llm.words import resolve_tokenizer_path
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_column_by_key,
)
from tests.support import to_sorted_tuples


def reference_pieces(rows, tokenizer_path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return pieces


def check_sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0 and within capacity."""
    token_counts = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins, free_spaces, token_counts = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == max_open_bins and length < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        bin_id, offset = bins.place(length)
        assert offset == 20 - best_fit_space == token_counts[bin_id]
        token_counts[bin_id] += length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        OpenBins(8, 2).place(9)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        random_text(random.Random(9), 20_000),
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "x")]
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(name),
        end_id=1,
        capacity=64,
    )
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(
        reference_pieces(rows, resolve_tokenizer_path(name), 64)
    )


def test_multi_lane_packing_is_dense_and_independent_of_input_partitioning(
    spark, word_tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "LANE_PIECES", 300)
    rng = random.Random(10)
    rows = [
        (doc_id, random_text(rng, int(rng.lognormvariate(2.5, 1))))
        for doc_id in range(900)
    ]
    pieces_df = tokenize_and_chunk(
        make_documents_df(spark, rows), word_tokenizer, 1, 256
    )
    packed_df = pack_pieces(pieces_df, 256, open_bins=128)
    packed_rows = packed_df.collect()
    assert to_sorted_tuples([row[:5] for row in packed_rows]) == to_sorted_tuples(
        reference_pieces(rows, word_tokenizer, 256)
    )
    assert np.mean(check_sequence_lengths(packed_rows, 256)) > 0.97 * 256
    assert sorted(packed_rows) == sorted(
        pack_pieces(pieces_df.repartition(5), 256, open_bins=128).collect()
    )

    sequences_by_id = {
        row.sequence_id: row for row in build_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences_by_id[row.sequence_id]
        assert sequence.ids[4 * row.offset :][: 4 * row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packs_duplicate_pieces_and_overwrites_conflicting_columns(spark):
    schema = "doc_id bigint, piece int, length bigint, offset string, lane string"
    packed_df = pack_pieces(
        create_local_dataframe(spark, [(None, 0, 3, "old", "mine")] * 3, schema),
        capacity=6,
    )
    assert to_sorted_tuples(packed_df.select("lane", "sequence_id", "offset")) == [
        ("mine", 0, 0),
        ("mine", 0, 3),
        ("mine", 1, 0),
    ]


def test_empty_input(spark, word_tokenizer):
    assert build_sequences(
        pack_pieces(tokenize_and_chunk(make_documents_df(spark, []), word_tokenizer, 1))
    ).isEmpty()


def test_query_uses_near_optimal_sequence_count(spark, small_dir, word_tokenizer):
    expected_pieces = reference_pieces(
        read_column_by_key(small_dir, "documents", "doc_id", "text").items(),
        word_tokenizer,
        4096,
    )
    packed_rows = queries.packed_documents(spark, small_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    token_counts = check_sequence_lengths(packed_rows, 4096)
    assert len(token_counts) <= sum(token_counts) // 4096 + 2
