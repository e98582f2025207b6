"""Join-based scoring for large catalogs with a sparse similarity matrix.

Only places that share visitors with a traveller's history get a collaborative score. All others
are scored on price affinity alone, so adding the few closest to the traveller's budget as
candidates is enough for an exact top-N result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.grid import cross_join_axis
from farelane.operators.lookup import Lookup
from farelane.operators.ordering import SortOrder, with_row_number, with_running_sum
from farelane.recommender.kernels import TIE_DECIMALS, TIE_SCALE
from farelane.recommender.state import RecommenderState
from farelane.recommender.weights import Weights
from farelane.session import materialize

_USER_PLACE_KEY = ["user_code", "place"]


class JoinScorer:
    """Scores places by joining visits to similar places. Cost scales with the number of similar pairs."""

    def __init__(self, weights: Weights):
        self._weights = weights

    def top_places(self, state: RecommenderState, users_df: DataFrame) -> DataFrame:
        history_df = materialize(
            state.interactions.join(users_df, "user_code", "left_semi")
        )
        users_df = materialize(_with_visited_count(users_df, history_df))
        known_users_df = users_df.filter(F.col("visited") > 0)
        cold_start_df = users_df.filter(F.col("visited") == 0)

        scores_df = self._score_related_and(
            _get_price_candidates(state, known_users_df), state, history_df
        )
        hybrid_df = _select_top_n(
            scores_df.join(known_users_df.select("user_code", "top_n"), "user_code"),
            F.col("top_n"),
        )
        popular_df = _select_candidate_range(
            cold_start_df, state.catalog, popularity_order()
        ).select(
            "user_code", F.col("position").cast("int").alias("place_rank"), "place"
        )
        return hybrid_df.unionByName(popular_df, allowMissingColumns=True)

    def unvisited_scores(self, state: RecommenderState) -> DataFrame:
        all_pairs_df = cross_join_axis(
            state.interactions.select("user_code").distinct(),
            state.catalog.select("place"),
        )
        return self._score_related_and(all_pairs_df, state, state.interactions)

    def _score_related_and(
        self, candidates_df: DataFrame, state: RecommenderState, history_df: DataFrame
    ) -> DataFrame:
        zero_terms_df = candidates_df.select(*_USER_PLACE_KEY, F.lit(0.0).alias("term"))
        terms_df = compute_collaborative_terms(
            history_df, build_similarity_lookup(state.similarities)
        ).unionByName(zero_terms_df)
        return _score(state, _sum_unvisited_terms(terms_df, history_df), self._weights)


def top_places_from_neighbours(
    state: RecommenderState,
    top_n: int,
    num_neighbours: int = 10,
    weights: Weights = Weights(),
) -> DataFrame:
    """Recommend places using only the nearest neighbours of each visited place.

    This is a cheaper model and is not equivalent to the full one. It processes up to `num_neighbours`
    rows per interaction regardless of catalog size, and a traveller may get fewer than `top_n` places.
    """
    neighbours_df = (
        state.similarities.filter(F.col("place") != F.col("other_place"))
        .withColumn("neighbour_rank", neighbour_rank())
        .filter(F.col("neighbour_rank") <= num_neighbours)
    )
    raw_scores_df = _sum_unvisited_terms(
        compute_collaborative_terms(
            state.interactions, build_similarity_lookup(neighbours_df)
        ),
        state.interactions,
    )
    return _select_top_n(
        with_rounded_affinity(_score(state, raw_scores_df, weights), weights),
        F.lit(top_n),
    )


def with_rounded_affinity(scores_df: DataFrame, weights: Weights) -> DataFrame:
    """Round affinity to remove floating-point noise and recompute the blended score for reporting."""
    rounded_df = scores_df.withColumn("affinity", F.round("affinity", TIE_DECIMALS))
    return rounded_df.withColumn(
        "score", weights.blend(F.col("collab_score"), F.col("affinity"))
    )


def get_popular_unvisited_places(
    state: RecommenderState, users_df: DataFrame
) -> DataFrame:
    """Return each traveller's `top_n` unvisited places, ranked by total stay count."""
    place_rank = F.row_number().over(
        Window.partitionBy("user_code").orderBy("position")
    )
    return (
        _select_candidate_range(
            _with_visited_count(users_df, state.interactions),
            state.catalog,
            popularity_order(),
        )
        .join(state.interactions, _USER_PLACE_KEY, "left_anti")
        .withColumn("place_rank", place_rank)
        .filter(F.col("place_rank") <= F.col("top_n"))
        .select("user_code", "place_rank", "place")
    )


def popularity_order() -> SortOrder:
    return [F.desc("stay_count"), "place"]


def neighbour_rank() -> Column:
    """Rank each place's neighbours by descending similarity, starting at 1."""
    order = [quantize_for_ranking("similarity").desc(), "other_place"]
    return F.row_number().over(Window.partitionBy("place").orderBy(*order))


def quantize_for_ranking(col_name: str) -> Column:
    """Quantize a column to integers so tied values compare equal. The kernels use the same arithmetic."""
    return F.floor(F.col(col_name) * TIE_SCALE + 0.5)


def build_similarity_lookup(similarities_df: DataFrame) -> Lookup:
    return Lookup.of(similarities_df.select("place", "other_place", "similarity"))


def compute_collaborative_terms(
    history_df: DataFrame, similarity_lookup: Lookup
) -> DataFrame:
    """Compute the `term` each visit contributes to the traveller's collaborative score for each similar `place`."""
    joined_df = similarity_lookup.attach(history_df, ["place"], "inner")
    term = F.col("stays") * F.col("similarity")
    return joined_df.select(
        "user_code", F.col("other_place").alias("place"), term.alias("term")
    )


def _sum_unvisited_terms(terms_df: DataFrame, history_df: DataFrame) -> DataFrame:
    # Union visits in as null terms so the same aggregation also flags the visited places to exclude.
    return (
        terms_df.unionByName(
            history_df.select(*_USER_PLACE_KEY), allowMissingColumns=True
        )
        .groupBy(*_USER_PLACE_KEY)
        .agg(
            F.sum("term").alias("collab_raw"),
            F.bool_or(F.isnull("term")).alias("is_visited"),
        )
        .filter(~F.col("is_visited"))
        .drop("is_visited")
    )


def _score(
    state: RecommenderState, raw_scores_df: DataFrame, weights: Weights
) -> DataFrame:
    max_raw_score = F.max("collab_raw").over(Window.partitionBy("user_code"))
    components = {
        "collab_score": F.coalesce(
            F.try_divide("collab_raw", max_raw_score), F.lit(0.0)
        ),
        "affinity": F.coalesce(
            1 - F.abs(F.col("budget") - F.col("scaled_price")), F.lit(0.0)
        ),
    }
    return (
        Lookup.of(state.places.select("place", "scaled_price"))
        .attach(raw_scores_df, ["place"])
        .join(state.user_prices.select("user_code", "budget"), "user_code", "left")
        .withColumns(components)
        .select(
            *_USER_PLACE_KEY,
            "collab_raw",
            *components,
            weights.blend(*map(F.col, components)).alias("score"),
        )
    )


def _select_top_n(scores_df: DataFrame, top_n: Column) -> DataFrame:
    rank_window = Window.partitionBy("user_code").orderBy(
        quantize_for_ranking("score").desc(), "place"
    )
    ranked_df = scores_df.withColumn("place_rank", F.row_number().over(rank_window))
    return ranked_df.filter(F.col("place_rank") <= top_n).select(
        "user_code", "place_rank", "place", "score"
    )


def _with_visited_count(users_df: DataFrame, history_df: DataFrame) -> DataFrame:
    visited_counts_df = history_df.groupBy("user_code").agg(
        F.count("*").alias("visited")
    )
    return users_df.join(visited_counts_df, "user_code", "left").fillna(
        0, subset=["visited"]
    )


def _select_candidate_range(
    users_df: DataFrame,
    places_df: DataFrame,
    order: SortOrder,
    skip: Column | None = None,
) -> DataFrame:
    """Select enough consecutive places in `order` to include `top_n` unvisited ones per traveller."""
    ranked_df = with_row_number(places_df, "position", order).select(
        "position", "place"
    )
    num_places = F.lit(ranked_df.count())
    first = F.lit(1) if skip is None else skip + 1
    last = F.least(
        first - 1 + F.least("top_n", num_places) + F.col("visited"), num_places
    )
    positions_df = users_df.select(
        "user_code", "top_n", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    return Lookup.of(ranked_df).attach(
        positions_df.withColumnRenamed("col", "position"), ["position"], "inner"
    )


def _get_price_candidates(state: RecommenderState, users_df: DataFrame) -> DataFrame:
    """Return every place that could rank in a traveller's top N on price affinity alone.

    Candidates are the closest places above the budget, the closest below it, and the first places
    by name, since name is the tiebreaker when affinities are equal.
    """
    price_level = F.round("scaled_price", TIE_DECIMALS).alias("level")
    prices_df = state.catalog.select("place", price_level).dropna()
    budgets_df = users_df.join(
        state.user_prices.select("user_code", F.col("budget").alias("level")).dropna(),
        "user_code",
    )
    combined_df = budgets_df.unionByName(prices_df, allowMissingColumns=True)
    offsets_df = with_running_sum(
        combined_df,
        "cheaper",
        F.col("place").isNotNull().cast("int"),
        ["level", "place"],
    )
    offsets_df = offsets_df.filter(F.col("place").isNull())
    candidate_dfs = [
        _select_candidate_range(
            offsets_df, prices_df, ["level", "place"], skip=F.col("cheaper")
        ),
        _select_candidate_range(
            offsets_df,
            prices_df,
            [F.desc("level"), "place"],
            skip=prices_df.count() - F.col("cheaper"),
        ),
        _select_candidate_range(users_df, state.catalog, ["place"]),
    ]
    return reduce(DataFrame.unionByName, candidate_dfs)
