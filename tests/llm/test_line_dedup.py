from __future__ import annotations

import os
import random

import pytest

from farelane.llm import queries
from farelane.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    random_text,
    read_column_by_key,
)
from tests.support import to_sorted_tuples


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(
    texts: dict, max_edits: int = 1, min_fuzzy_length: int = 10
) -> dict:
    seen_lines, result = set(), {}
    for doc_id in sorted(texts):
        lines, removed = (texts[doc_id] or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if line.strip(" \t\r\f\v"):
                fuzzy_matches = (
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_lines
                    if min(len(line), len(other)) >= min_fuzzy_length
                )
                removed += [line_no] * (line in seen_lines or any(fuzzy_matches))
                seen_lines.add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = (None if texts[doc_id] is None else deduped_text, removed)
    return result


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def make_texts_with_duplicate_lines(max_words: int) -> dict:
    rng = random.Random(max_words)
    base_lines = [random_text(rng, rng.randint(1, max_words)) for _ in range(25)] + [
        "-" * 12,
        "ab" * 6,
        "",
        "abcdefghij",
    ]
    generated = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
            for _ in range(6)
        )
        for _ in range(50)
    ]
    texts = [*generated, *EDGE_CASE_TEXTS * 2]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


def test_dedup_at_edit_distance_one_matches_brute_force(spark):
    long_line = random_text(random.Random(4), 40_000)
    texts = make_texts_with_duplicate_lines(60) | {
        600: long_line,
        601: f"{long_line[:77_777]}#{long_line[77_777:]}\n#{long_line}#",
    }
    texts |= {
        602: "=" * 300_000,
        603: "=" * 300_001,
        604: "=" * 299_998 + "\n" + "=" * 299_997,
    }
    assert collect_by_key(
        find_repeated_lines(make_documents_df(spark, texts.items()))
    ) == brute_force_line_dedup(texts)


def test_drop_repeated_lines_preserves_columns_and_returns_one_row_per_id(spark):
    rows = [
        (2, "All rights reserved!\n\nown", "a", 1),
        (1, "All rights reserved.", "b", 2),
        (3, None, None, 3),
    ]
    rows += [
        (1, "All rights reserved.", "b", 2),
        (None, "no id", "c", 4),
        (4, "own", "d", 5),
    ]
    deduped_df = drop_repeated_lines(
        create_local_dataframe(
            spark, rows, "doc_id bigint, text string, lines string, removed_lines int"
        )
    )
    assert to_sorted_tuples(deduped_df) == [
        rows[1],
        (2, "\nown", "a", 1),
        (3, None, None, 3),
        (4, "", "d", 5),
    ]


def test_empty_input(spark):
    assert find_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_line_dedup(
        read_column_by_key(small_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_by_key(queries.documents_without_repeated_lines(spark, small_dir))
        == expected
    )
