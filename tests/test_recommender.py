"""Tests for the recommender against a hand-computed example and a dense brute-force reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.jobs import recommending
from farelane.plans import recommendations_sql, streams_sql
from farelane.recommender import joined_scoring, matrix_scoring, scoring, similarity
from farelane.recommender.scoring import Recommender
from farelane.recommender.state import RecommenderState
from farelane.recommender.weights import Weights
from farelane.session import create_local_dataframe
from farelane.sources.tables import table
from farelane.storage.load_table import UpsertTable
from farelane.storage.versions import get_current_version_path
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    run_sql,
    session_settings,
    to_sorted_tuples,
)

PRICES = {"A": 100.0, "B": 200.0, "C": 300.0, "D": 500.0}
BOOKING_HISTORIES = {1: "AAB", 2: "AC", 3: "ABCD", 4: "D"}


def make_hotels_df(spark, histories: dict, prices: dict):
    stays = [(user, place) for user, places in histories.items() for place in places]
    rows = [
        {"user_code": user, "place": place, "price": prices[place]}
        for user, place in stays
    ]
    return frame(spark, "hotels", rows)


def make_users_df(spark, user_codes):
    return frame(spark, "users", [{"user_code": code} for code in user_codes])


def compute_dense_recommendations(
    histories: dict, prices: dict, top_n: int, weights: Weights
) -> list[tuple]:
    """Compute each traveller's top-N recommendations from dense stay, similarity and score matrices."""
    places = sorted(set().union(*histories.values()))
    stay_counts = np.array(
        [[history.count(place) for place in places] for history in histories.values()]
    )
    nightly_prices = np.array([prices[place] for place in places])
    unit_vectors = stay_counts / np.linalg.norm(stay_counts, axis=0)
    collab_scores = stay_counts @ (unit_vectors.T @ unit_vectors) * (stay_counts == 0)
    scaled_prices = (nightly_prices - nightly_prices.min()) / np.ptp(nightly_prices)
    price_distances = np.abs(
        np.subtract.outer(
            stay_counts @ scaled_prices / stay_counts.sum(axis=1), scaled_prices
        )
    )
    scores = weights.collab * collab_scores / collab_scores.max(
        axis=1, keepdims=True
    ).clip(1e-300) + weights.price * (1 - price_distances)

    rows = []
    for user_index, user in enumerate(histories):
        ranking = sorted(
            (-round(scores[user_index, i], 9), i)
            for i in np.flatnonzero(stay_counts[user_index] == 0)
        )
        rows += [
            (user, rank + 1, places[i], float(scores[user_index, i]))
            for rank, (_, i) in enumerate(ranking[:top_n])
        ]
    return rows


def test_recommendations_match_hand_computed_example(spark, output):
    recommending.build_state(make_hotels_df(spark, {9: "ABC"}, PRICES), output)
    recommending.build_state(make_hotels_df(spark, BOOKING_HISTORIES, PRICES), output)
    recommendations_df = recommending.recommend_for_all_users(
        make_users_df(spark, [1, 1, 2, 3, 4, 5, None]), f"{output}/state", output
    )
    expected_hybrid = [
        (1, 1, "C", 0.875),
        (1, 2, "D", 0.480759),
        (2, 1, "B", 1.0),
        (2, 2, "D", 0.479145),
    ]
    expected_hybrid += [(4, 1, "C", 0.85), (4, 2, "B", 0.775), (4, 3, "A", 0.404145)]
    expected_popular = [
        (5, rank, place, None, "popular") for rank, place in enumerate("ABC", 1)
    ]
    assert_same_rows(
        recommendations_df,
        [(*row, "hybrid") for row in expected_hybrid] + expected_popular,
        tolerance=1e-6,
    )


@pytest.fixture(params=["whole matrix", "split matrix", "joins"])
def each_scoring(request, monkeypatch):
    def choose_scorer(state: RecommenderState, weights: Weights):
        if request.param == "joins":
            return joined_scoring.JoinScorer(weights)
        return matrix_scoring.MatrixScorer.split(
            state, weights, matrix_scoring.collect_catalog_if_broadcastable(state)
        )

    if request.param != "whole matrix":
        monkeypatch.setattr(similarity, "WIDE_PLACES", 4)
        monkeypatch.setattr(scoring, "choose_scoring", choose_scorer)


def test_shared_account_switches_large_catalog_from_join_to_matrix_scorer(
    spark, monkeypatch
):
    monkeypatch.setattr(matrix_scoring, "MATRIX_CELLS", 100**2)
    prices = {f"place {i}": 100.0 for i in range(200)}
    single_stay_histories = {user: [place] for user, place in enumerate(prices)}
    sparse_state, dense_state = (
        RecommenderState.build(make_hotels_df(spark, histories, prices))
        for histories in (single_stay_histories, {0: prices})
    )
    assert isinstance(
        scoring.choose_scoring(sparse_state, Weights()), joined_scoring.JoinScorer
    )
    assert isinstance(
        scoring.choose_scoring(dense_state, Weights()), matrix_scoring.MatrixScorer
    )


def test_split_matrix_matches_brute_force_on_large_skewed_data_without_exploding_histories(
    spark,
):
    rng = random.Random(6)
    prices = {f"place {i}": float(rng.randrange(50, 4_000)) for i in range(2_300)}
    histories = {
        user: rng.choices([*prices], k=rng.randrange(1, 9)) for user in range(300)
    }
    histories[-1] = [*prices][:2_100] + rng.choices([*prices], k=500)
    state = RecommenderState.build(make_hotels_df(spark, histories, prices))
    catalog = matrix_scoring.collect_catalog_if_broadcastable(state)
    assert not matrix_scoring.fits_as_matrix(catalog)

    scorer = matrix_scoring.MatrixScorer.split(state, Weights(), catalog)
    requests_df = make_users_df(spark, histories).select(
        "user_code", F.lit(5).cast("bigint").alias("top_n")
    )
    assert_same_rows(
        scorer.top_places(state, requests_df),
        compute_dense_recommendations(histories, prices, 5, Weights()),
    )
    assert scorer.histories(state, requests_df).count() == len(histories)
    assert "Generate" not in get_physical_plan(scorer.top_places(state, requests_df))


def test_scores_round_half_up_with_every_scorer(spark, each_scoring):
    # B scores 2.5e-9 and A scores 2e-9. Half-even rounding would tie them, and A would win the tiebreak.
    state = RecommenderState.build(
        make_hotels_df(
            spark, {1: "C", 2: "ABD"}, {"A": 20.0, "B": 0.0, "C": 0.0, "D": 100.0}
        )
    )
    recommendations_df = Recommender(
        state, Weights(collab=0.0, price=2.5e-9)
    ).recommend(make_users_df(spark, [1]))
    assert [
        place
        for _, place in to_sorted_tuples(
            recommendations_df.select("place_rank", "place")
        )
    ] == ["B", "A", "D"]


def test_shared_account_tile_pairs_are_distributed_across_partitions(spark):
    rows = [(1, f"place {i}", 1) for i in range(400)]
    stays_df = create_local_dataframe(
        spark, rows, "user_code bigint, place string, stays bigint"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        blocks_df = similarity._build_tile_blocks(stays_df, tiles=20)
        join_keys = re.findall(
            r"Left keys \[\d\]: (.*)", re.sub(r"#\w+", "", get_physical_plan(blocks_df))
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in blocks_df.select(F.spark_partition_id()).collect()
        )
    assert join_keys == ["[user_code, down]", "[user_code, across]"]
    assert (
        partition_sizes.total() == 20 * 21 // 2
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


def test_single_user_lookup_uses_predicate_pushdown(spark, output):
    state = recommending.build_state(
        make_hotels_df(spark, BOOKING_HISTORIES, PRICES), output
    )
    recommendations_df = recommending.recommend_for_user(spark, f"{output}/state", 1)
    assert_same_rows(
        recommendations_df.select("place", "score"),
        [("C", 0.875), ("D", 0.480759)],
        tolerance=1e-6,
    )
    assert get_physical_plan(recommendations_df).count("EqualTo(user_code,1)") == 2
    assert "In(place, [A,B])" in get_physical_plan(state.of_traveller(1).similarities)


def test_edge_case_responses_match_reference_sql_with_every_scorer(
    spark, awkward_dir, output, each_scoring
):
    recommender = Recommender(
        recommending.build_state(table(spark, awkward_dir, "hotels"), output)
    )
    responses_df = recommender.answer(
        table(spark, awkward_dir, "place_requests").distinct()
    )
    assert_same_rows(responses_df, run_sql(streams_sql.PLACE_ANSWERS, awkward_dir))
    assert_same_rows(
        recommender.explain(),
        run_sql(recommendations_sql.CANDIDATE_SCORES, awkward_dir),
    )


def test_sparse_catalog_ranking_matches_brute_force(spark, monkeypatch, each_scoring):
    monkeypatch.setattr(similarity, "TILE_PLACES", 64)
    rng = random.Random(5)
    weights = Weights(collab=0.2, price=0.8)
    prices = {f"place {i}": float(rng.randrange(50, 400, 7)) for i in range(400)}
    histories = {
        user: rng.choices([*prices], k=rng.randrange(1, 6)) for user in range(150)
    }

    recommender = Recommender(
        RecommenderState.build(make_hotels_df(spark, histories, prices)), weights
    )
    recommendations_df = recommender.recommend(make_users_df(spark, histories), top_n=7)
    assert_same_rows(
        recommendations_df.drop("basis"),
        compute_dense_recommendations(histories, prices, 7, weights),
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Weights(price=-0.3)


def test_exports_stay_matrix_with_place_index(spark, output):
    matrix_df = recommending.export_stay_matrix(
        make_hotels_df(spark, BOOKING_HISTORIES, PRICES), output
    )
    assert dict(matrix_df.collect()) == {
        1: [2, 1, 0, 0],
        2: [1, 0, 1, 0],
        3: [1, 1, 1, 1],
        4: [0, 0, 0, 1],
    }
    places_df = spark.read.parquet(
        get_current_version_path(spark, f"{output}/stay_matrix") + "/places"
    )
    assert to_sorted_tuples(places_df) == list(enumerate("ABCD"))


def test_retrying_failed_refresh_is_idempotent_and_matches_full_rebuild(
    spark, output, monkeypatch
):
    users_df = frame(spark, "users", EDGE_CASE_TABLES["users"])
    stays = EDGE_CASE_TABLES["hotels"]
    first_batch_df = frame(spark, "hotels", stays[::2])
    second_batch_df = frame(spark, "hotels", stays[1::2])
    recommending.refresh(users_df, first_batch_df, "first", output)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(UpsertTable, "apply", lambda *_: 1 / 0)
        recommending.refresh(users_df, second_batch_df, "second", output)

    changes, replayed_changes = (
        to_sorted_tuples(
            recommending.refresh(users_df, second_batch_df, "second", output)
        )
        for _ in range(2)
    )
    assert changes == replayed_changes and {"removed", "replaced"} <= {
        change[-1] for change in changes
    }
    rebuilt_state = RecommenderState.build(first_batch_df.union(second_batch_df))
    assert_same_rows(
        RecommenderState.load(spark, f"{output}/state").entries(),
        rebuilt_state.entries(),
    )
    expected_df = Recommender(rebuilt_state).recommend(users_df).drop("score", "basis")
    assert_same_rows(recommending.read_recommendations(spark, output), expected_df)
