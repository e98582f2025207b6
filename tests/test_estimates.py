"""Tests that approximate results stay within their stated error bounds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farelane.operators.insights import QUARTILES, travellers_per_route
from farelane.plans import dashboard, recommendations, recommendations_sql
from tests.support import run_sql, to_sorted_tuples, write_tables


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(
    estimate: float, values: np.ndarray, quantile: float
) -> bool:
    target_rank = quantile * len(values)
    tolerance = 0.001 * len(values) + 1
    return (values < estimate).sum() <= target_rank + tolerance and (
        values <= estimate
    ).sum() >= target_rank - tolerance


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    query = "SELECT flight_type, list(price) FROM flights WHERE flight_type NOTNULL AND isfinite(price) GROUP BY 1"
    prices = {
        flight_type: np.array(values)
        for flight_type, values in to_sorted_tuples(run_sql(query, data_dir))
    }
    quartile_rows = dashboard.approx_price_quartiles(spark, data_dir).collect()
    assert sorted(row.flight_type for row in quartile_rows) == sorted(prices)
    for row in quartile_rows:
        values = prices[row.flight_type]
        assert (row.fare_count, row.min_price, row.max_price) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert all(
            is_within_rank_tolerance(row[name], values, quantile)
            for name, quantile in QUARTILES.items()
        )


def assert_traveller_counts_close(spark, data_dir: str) -> None:
    query = """
        SELECT origin, destination, count(*), count(DISTINCT user_code) FROM flights
        WHERE origin NOTNULL AND destination NOTNULL GROUP BY 1, 2
    """
    estimated = to_sorted_tuples(dashboard.approx_route_travellers(spark, data_dir))
    exact = to_sorted_tuples(run_sql(query, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_approx_traveller_counts_are_within_tolerance(spark, data_dir):
    assert_traveller_counts_close(spark, data_dir)


def test_approx_traveller_counts_are_within_tolerance_at_high_cardinality(
    spark, tmp_path
):
    flights = [
        {"origin": "Alda", "destination": f"{code % 3}", "user_code": code % 30_000}
        for code in range(50_000)
    ]
    assert_traveller_counts_close(spark, write_tables(tmp_path, flights=flights))


def test_approx_traveller_counts_ignore_duplicates_and_row_order(spark):
    flights_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'Alda' AS origin",
        "string(floor(log2(id + 1))) AS destination",
        "id AS user_code",
    )
    input_dfs = [
        flights_df,
        flights_df.orderBy("user_code", ascending=False),
        flights_df.union(flights_df).repartition(7),
    ]
    baseline, *others = [
        to_sorted_tuples(travellers_per_route(df).drop("flight_count"))
        for df in input_dfs
    ]
    assert others == [baseline, baseline]


def test_approx_similarity_finds_highly_similar_pairs_within_tolerance(spark, data_dir):
    all_pairs = to_sorted_tuples(run_sql(recommendations_sql.SIMILAR_PLACES, data_dir))
    exact = {row[:2]: row[3] for row in all_pairs if row[0] < row[1]}
    rows = to_sorted_tuples(recommendations.approx_place_similarity(spark, data_dir))
    estimated = {row[:2]: row[2] for row in rows}
    assert len(estimated) == len(rows)
    assert all(
        pair in estimated for pair, similarity in exact.items() if similarity >= 0.35
    )
    assert all(
        exact[pair] >= 0.25 and abs(exact[pair] - estimate) <= 0.05
        for pair, estimate in estimated.items()
    )


def test_approx_similarity_has_no_false_positives_or_negatives_on_long_tail(
    spark, tmp_path
):
    rng = random.Random(4)
    stays = [
        (user, rng.randrange(3_000))
        for user in range(2_500)
        for _ in range(rng.randrange(1, 5))
    ]
    # Two users visit 1,000 places, but most of those places also have a repeat guest who dominates their vector.
    stays += [(user, place) for user in (-1, -2) for place in range(1_000)]
    stays += [(10_000 + place, place) for place in range(50, 1_000) for _ in range(5)]
    stays += [(3_299, 3_000), (8_475, 3_001)]
    user_to_index = {user: i for i, user in enumerate(dict(stays))}
    counts = np.zeros((len(dict(stays)), 3_002))
    for user, place in stays:
        counts[user_to_index[user], place] += 1
    unit_vectors = counts / np.linalg.norm(counts, axis=0).clip(1)
    cosine_similarities = np.triu(unit_vectors.T @ unit_vectors, 1)

    hotels = [{"user_code": user, "place": f"{place:04}"} for user, place in stays]
    rows = to_sorted_tuples(
        recommendations.approx_place_similarity(
            spark, write_tables(tmp_path, hotels=hotels)
        )
    )
    estimated = {
        (int(place), int(other_place)): similarity
        for place, other_place, similarity in rows
    }
    assert len(estimated) == len(rows) and (3_000, 3_001) not in estimated
    assert estimated.keys() >= set(
        map(tuple, np.argwhere(cosine_similarities > 0.3 + 1e-9).tolist())
    )
    assert all(
        similarity >= 0.3 and abs(similarity - cosine_similarities[pair]) < 1e-9
        for pair, similarity in estimated.items()
    )
