from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import queries, queries_sql
from farelane.llm.arrays import mix64
from farelane.llm.jaccard_join import drop_similar_documents, find_similar_groups
from farelane.llm.signature_tree import SignatureTree
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    run_corpus_sql,
    make_documents_df,
    random_text,
    mutate_words,
    brute_force_jaccard_groups,
    reference_connected_components,
    read_column_by_key,
)
from tests.support import assert_same_rows, to_sorted_tuples


def build_signature_tree(sets: list[set]) -> SignatureTree:
    return SignatureTree(
        [np.sort(mix64(np.array(list(s), np.uint64))) for s in sets],
        np.zeros(len(sets), np.int64),
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=40),
    st.sampled_from([30, 80, 100]),
)
def test_signature_tree_matches_brute_force(sets, threshold_pct):
    sets = sorted(sets, key=len)
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    labels = build_signature_tree(sets).components(threshold_pct, np.arange(len(sets)))
    assert dict(enumerate(labels)) == reference_connected_components(
        range(len(sets)), edges
    )


@pytest.mark.parametrize(
    ("own_tokens", "groups", "comparisons"), [(2, 1, 499), (30, 500, 0)]
)
def test_avoids_all_pairs_comparison_for_near_duplicates_and_boilerplate(
    own_tokens, groups, comparisons
):
    tree = build_signature_tree(
        [{*range(100), *range(1000 * n, 1000 * n + own_tokens)} for n in range(1, 501)]
    )
    assert len(set(tree.components(80, np.arange(500)))) == groups
    assert tree.verified_pairs == comparisons


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    base = random_text(rng, 120)
    boilerplate = random_text(rng, 80)
    long_text = random_text(rng, 30_000)
    words = random_text(rng, 14).split()
    mutation_chain = [random_text(rng, 100)]
    for _ in range(12):
        mutation_chain.append(mutate_words(rng, mutation_chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *[mutate_words(rng, base, rng.randint(0, 4)) for _ in range(70)],
        *[f"{boilerplate} {random_text(rng, rng.randint(4, 30))}" for _ in range(50)],
        *[random_text(rng, rng.randint(1, 60)) for _ in range(30)],
        *mutation_chain,
        long_text,
        mutate_words(rng, long_text, 200),
        # Sharing 8 of 10 shingles is exactly at the similarity threshold; 6 of 8 is below it.
        *[" ".join(words[:count]) for count in (14, 12, 10)],
        *[
            "Few Words",
            "few\t\twords\n",
            "few words more",
            "École",
            "école",
            "a\u00a0b",
            "a b",
        ],
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(corpus)), corpus, strict=True))


def test_similar_groups_match_brute_force(spark, texts):
    assert collect_by_key(
        find_similar_groups(make_documents_df(spark, texts.items()))
    ) == brute_force_jaccard_groups(texts)


def test_deduplication_keeps_all_columns_and_one_row_per_id(spark):
    rows = [
        (2, "same", "a", 1),
        (1, "SAME", "b", 2),
        (1, "SAME", "b", 2),
        (None, "other", "c", 3),
        (3, None, None, 4),
    ]
    rows += [(4, None, "d", 5), (4, "text", "e", 6)]
    deduplicated_df = drop_similar_documents(
        create_local_dataframe(
            spark, rows, "doc_id bigint, text string, component_id string, id int"
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id", "id"]
    assert to_sorted_tuples(deduplicated_df) == [
        (1, "SAME", "b", 2),
        (3, None, None, 4),
        (4, "text", "e", 6),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_and_sql(spark, small_dir):
    expected = brute_force_jaccard_groups(
        read_column_by_key(small_dir, "documents", "doc_id", "text")
    )
    groups_df = queries.similar_documents(spark, small_dir)
    assert collect_by_key(groups_df) == expected
    assert_same_rows(
        groups_df, run_corpus_sql(queries_sql.SIMILAR_DOCUMENTS, small_dir)
    )
