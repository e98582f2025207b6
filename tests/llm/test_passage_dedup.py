from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import prefix_free, queries
from farelane.llm.passage_dedup import drop_repeated_passages, find_repeated_passages
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    brute_force_passage_dedup,
    random_text,
    mutate_words,
    read_column_by_key,
    brute_force_repeated_word_spans,
)
from tests.support import to_sorted_tuples

_PARTS = [
    b"a",
    b"b",
    b"\0",
    b"\xff",
    b"\0" * 9,
    b"abababababab",
    b"a longer phrase that recurs",
]
repetitive_bytes = st.lists(st.sampled_from(_PARTS), min_size=1, max_size=60).map(
    b"".join
)


@settings(deadline=None)
@given(repetitive_bytes, st.sampled_from([2, 5, 48]), st.integers(1, 30))
def test_prefix_free_parsing_matches_naive_suffix_sort(text, phrase_bytes, length):
    data = np.frombuffer(text, np.uint8)
    positions = np.arange(max(len(text) - length + 1, 1))
    order = prefix_free.argsort_suffixes(data, positions, phrase_bytes)
    assert order.tolist() == sorted(positions, key=lambda pos: text[pos:])
    prefixes = [text[pos : pos + length] for pos in order]
    expected = [False, *[a == b for a, b in zip(prefixes, prefixes[1:], strict=False)]]
    assert (
        prefix_free.matches_previous(data, positions, order, length).tolist()
        == expected
    )


@given(repetitive_bytes, st.integers(1, 20), st.integers(1, 8))
def test_trigger_spacing_never_exceeds_max_gap(text, max_gap, window):
    triggers = prefix_free.find_trigger_positions(
        np.frombuffer(text, np.uint8), max_gap, window
    )
    num_spans = max(len(text) - max_gap - window + 1, 0)
    assert np.diff([-1, *triggers, num_spans]).max() <= max_gap


def make_texts_with_duplicate_passages(length: int) -> dict[int, str | None]:
    rng = random.Random(length)
    base_text = random_text(rng, length)
    passage = random_text(rng, length // 4)
    intra_doc_passage = random_text(rng, length // 3)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("XYZW", k=size))
        for size in (length, length - 1, length + 2)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[mutate_words(rng, base_text, rng.randint(0, 6)) for _ in range(15)],
        *[
            f"{random_text(rng, rng.randint(0, 40))} {passage} {random_text(rng, rng.randint(0, 40))}"
            for _ in range(40)
        ],
        *[
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"5{below_threshold}6",
            f"7{below_threshold}8",
            f"{intra_doc_passage} and again {intra_doc_passage}",
        ],
        # This string would be a duplicate only if matches could cross document boundaries.
        *[split_text, split_text[: length // 2], split_text[length // 2 :]],
        *[
            "q" * length,
            "r" * (length + 1),
            "ab" * length,
            "\0" * 3 * length,
            "€uro" * length + "!",
        ],
    ]
    return dict(enumerate(texts, start=-5))


def test_repeated_spans_match_brute_force(spark):
    long_text = random_text(random.Random(3), 25_000)
    texts = make_texts_with_duplicate_passages(400) | {
        1000: long_text,
        1001: f"Preface. {long_text[5_000:]}",
        1002: "z" * 150_000,
    }
    assert collect_by_key(
        find_repeated_passages(make_documents_df(spark, texts.items()))
    ) == brute_force_passage_dedup(texts, 400)


def test_drop_repeated_passages_respects_utf8_boundaries_and_preserves_columns(spark):
    # The duplicate span starts in the last byte of ä and Ĥ, and ends in the first byte of é and è.
    rows = [
        (1, "Aä0123456789é one", "a", 1),
        (2, "BĤ0123456789è two", "b", 2),
        (3, None, "c", 3),
    ]
    rows += [(4, "a row that came twice", "d", 4)] * 2 + [(None, "no id", "e", 5)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, removed string, bytes int"
    )
    expected = [
        (1, "A one", "a", 1),
        (2, "B two", "b", 2),
        (3, None, "c", 3),
        (4, "a row that came twice", "d", 4),
    ]
    assert to_sorted_tuples(drop_repeated_passages(docs_df, min_bytes=10)) == expected


def test_empty_input(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    dedup_results = brute_force_passage_dedup(texts, 400)
    word_spans = brute_force_repeated_word_spans(texts, 51)
    repeated_word_counts = {
        doc_id: sum(span["stop"] - span["start"] for span in spans)
        for doc_id, spans in word_spans.items()
    }
    assert collect_by_key(queries.repeated_passage_report(spark, small_dir)) == {
        doc_id: (
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, (size, spans, deduped) in dedup_results.items()
    }


def test_report_removal_threshold_uses_bytes_not_words(spark, tmp_path):
    # Synthetic data: passages of 80 and 81 words (399 and 404 bytes).
    short, long = (
        " ".join(f"{letter}{i:03}" for i in range(num_words))
        for letter, num_words in (("s", 80), ("l", 81))
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]", long.upper()]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_passage_report(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert collect_by_key(report_df) == {
        0: (401, 0),
        1: (401, 0),
        2: (406, 404),
        3: (406, 404),
        4: (404, 0),
    }


def test_report_counts_duplicates_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    # Synthetic data: passages of 50 and 51 short words. The last copy uses different whitespace.
    words_50, words_51 = (
        [f"{letter}{i}" for i in range(num_words)]
        for letter, num_words in (("f", 50), ("l", 51))
    )
    texts = [
        " ".join(["a", *words_50, "b"]),
        " ".join(words_50),
        " ".join(["c", *words_51, "d"]),
        "\r\n".join(words_51),
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_passage_report(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert collect_by_key(report_df) == {
        0: (0, 0),
        1: (0, 0),
        2: (0, 51),
        3: (0, 51),
        4: (0, 0),
    }
