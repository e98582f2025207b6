from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelane.session import create_local_dataframe, materialize_as_parquet
from tests.llm.corpus import (
    collect_by_key,
    random_text,
    mutate_words,
    read_column_by_key,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row int"

RNG = random.Random(14)
STORY = random_text(RNG, 300)
PASSAGE = random_text(RNG, 51)
FOOTER = "Follow us for more of these stories."
SHARED_PASSAGE = random_text(RNG, 45)
UNIQUE_TEXTS = [random_text(RNG, 60) for _ in range(4)]
TEXTS = {
    1: None,
    2: "12345 !!!",
    3: f"{UNIQUE_TEXTS[0]}\n{FOOTER}",
    4: f"{UNIQUE_TEXTS[1]}\n{FOOTER[:-1]}",
    5: f"{UNIQUE_TEXTS[0]}\n{FOOTER}",
    6: STORY,
    7: mutate_words(RNG, STORY, 3),
    8: f"{UNIQUE_TEXTS[2]}({PASSAGE})",
    9: f"[{PASSAGE}]{UNIQUE_TEXTS[3]}",
    10: f"{random_text(RNG, 60)} {SHARED_PASSAGE}",
    11: f"{SHARED_PASSAGE} {random_text(RNG, 20_000)}",
}


@pytest.fixture(scope="module")
def stages(spark):
    rows = [
        (doc_id, text, "xx" if doc_id % 3 else None, None, len(text or ""), "mine", 7)
        for doc_id, text in TEXTS.items()
    ]
    docs_df = create_local_dataframe(spark, [*rows, rows[-1]], SCHEMA)
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        results[name] = docs_df = materialize_as_parquet(stage(spark, docs_df, ""))
    return results


def test_each_stage_removes_only_expected_content(stages):
    expected = {doc_id: text for doc_id, text in TEXTS.items() if doc_id > 2}
    changes_by_stage = {
        "language_id": {},
        "line_dedup": {4: UNIQUE_TEXTS[1], 5: None},
        "jaccard_join": {7: None},
        "suffix_array_dedup": {8: f"{UNIQUE_TEXTS[2]}()", 9: f"[]{UNIQUE_TEXTS[3]}"},
    }
    for name, changes in changes_by_stage.items():
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert stages[name].dtypes == [
            tuple(column.split()) for column in SCHEMA.split(", ")
        ]
        actual = collect_by_key(
            stages[name].select("doc_id", "text", "n_chars", "score", "row").distinct()
        )
        assert actual == {
            doc_id: (text, len(text), "mine", 7) for doc_id, text in expected.items()
        }


def test_final_stage_packs_exactly_the_remaining_documents(stages, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    pieces = sorted(stages["best_fit_packing"].collect())
    texts = collect_by_key(stages["suffix_array_dedup"].select("doc_id", "text"))
    assert {piece.doc_id for piece in pieces} == texts.keys()
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_pipeline_retains_most_documents_and_drops_later_duplicates(spark, small_dir):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text")
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, small_dir).select("doc_id").collect()
    }
    assert retained_ids <= set(first_id_by_text.values()) and len(
        retained_ids
    ) > 0.85 * len(first_id_by_text)


def test_empty_input(spark, tmp_path):
    create_local_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
