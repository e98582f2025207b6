"""Score with per-task matrix products, without generating rows for places that are not recommended."""

from __future__ import annotations

import math
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.lookup import Lookup, collect_if_small
from farelane.recommender.joined_scoring import (
    compute_collaborative_terms,
    build_similarity_lookup,
)
from farelane.recommender.kernels import PlaceCatalog
from farelane.recommender.similarity import (
    co_visits,
    squared_stays,
    find_heavy_users,
    with_cosine_similarity,
)
from farelane.recommender.state import RecommenderState
from farelane.recommender.weights import Weights
from farelane.session import materialize

# Maximum matrix cells per task (32 MB): a full matrix for 2,048 places, or 16 vectors over 262,144 places.
MATRIX_CELLS = 2_048**2
_MIN_VECTORS = 16

_TOP_PLACES_SCHEMA = "user_code bigint, place_rank int, place string, score double"
_SCORES_SCHEMA = "user_code bigint, place string, collab_raw double, collab_score double, affinity double, score double"


def collect_catalog_if_broadcastable(state: RecommenderState) -> pa.Table | None:
    """Collect the catalog if it is broadcastable and `_MIN_VECTORS` vectors over it fit in a task, else return None."""
    places = state.catalog.select("place", _key("place"), "stay_count", "scaled_price")
    return collect_if_small(places, MATRIX_CELLS // _MIN_VECTORS)


def fits_as_matrix(places: pa.Table) -> bool:
    return len(places) <= math.isqrt(MATRIX_CELLS)


class MatrixScorer:
    """Scorer that sends the `PlaceCatalog` to every task and shuffles each user's rows once."""

    def __init__(self, catalog: PlaceCatalog, similarity_lookup: Lookup | None = None):
        self._catalog = catalog
        self._related = similarity_lookup

    @classmethod
    def whole(
        cls, state: RecommenderState, weights: Weights, places: pa.Table
    ) -> MatrixScorer:
        """Build a scorer from the full similarity matrix. The catalog must satisfy `fits_as_matrix`."""
        links = state.similarities.select(
            _key("place"), _key("other_place"), "similarity"
        )
        return cls(
            PlaceCatalog(places, _collect_links(links), False, *astuple(weights))
        )

    @classmethod
    def split(
        cls, state: RecommenderState, weights: Weights, places: pa.Table
    ) -> MatrixScorer:
        """Build a scorer for a large catalog with a dense similarity matrix, which one shared account can cause.

        The similarity matrix is a sum of one outer product per user. The heaviest users' terms stay
        factored as vectors over the places. The rest are summed into a sparse table, which is joined.
        """
        is_heavy_user = F.col("user_code").isin(
            find_heavy_users(state.interactions, MATRIX_CELLS // len(places))
        )
        squared_norms = materialize(
            state.interactions.groupBy("place").agg(squared_stays())
        )
        heavy_user_stays = state.interactions.filter(is_heavy_user).join(
            squared_norms, "place"
        )
        links = heavy_user_stays.select(
            _key("place"), "user_code", F.col("stays") / F.sqrt("squared_stays")
        )
        sparse = with_cosine_similarity(
            co_visits(state.interactions.filter(~is_heavy_user), len(places)),
            squared_norms,
        )
        return cls(
            PlaceCatalog(places, _collect_links(links), True, *astuple(weights)),
            build_similarity_lookup(sparse),
        )

    def top_places(self, state: RecommenderState, target_users: DataFrame) -> DataFrame:
        return self.histories(state, target_users).mapInArrow(
            self._catalog.top_places, _TOP_PLACES_SCHEMA
        )

    def unvisited_scores(self, state: RecommenderState) -> DataFrame:
        return self.histories(state).mapInArrow(
            self._catalog.unvisited_scores, _SCORES_SCHEMA
        )

    def histories(
        self, state: RecommenderState, target_users: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per target user (default: all users with stays). Arrays never exceed the catalog size."""
        budgets = state.user_prices.select("user_code", "budget")
        features = state.interactions.unionByName(budgets, allowMissingColumns=True)
        agg_exprs = [
            _collect_place_amounts("stays").alias("visits"),
            F.max("budget").alias("budget"),
        ]
        if self._related:
            terms = compute_collaborative_terms(state.interactions, self._related)
            sparse_scores = terms.groupBy("user_code", "place").agg(
                F.sum("term").alias("pull")
            )
            features = features.unionByName(sparse_scores, allowMissingColumns=True)
            agg_exprs.append(_collect_place_amounts("pull").alias("pulls"))
        if target_users is None:
            return (
                features.groupBy("user_code")
                .agg(*agg_exprs)
                .filter(F.size("visits") > 0)
            )
        grouped_by_user = features.unionByName(
            target_users, allowMissingColumns=True
        ).groupBy("user_code")
        return grouped_by_user.agg(*agg_exprs, F.max("top_n").alias("top_n")).filter(
            F.col("top_n").isNotNull()
        )


def _key(place: str) -> Column:
    """Hash a place name to a fixed-size key, used instead of the name in large collections."""
    return F.xxhash64(place).alias("key")


def _collect_links(links: DataFrame) -> pa.Table:
    """Collect the matrix entries as an Arrow table. The input has at most `MATRIX_CELLS` rows."""
    return links.toDF("key", "other_key", "weight").toArrow()


def _collect_place_amounts(amount: str) -> Column:
    return F.collect_list(
        F.when(F.col(amount).isNotNull(), F.struct(_key("place"), amount))
    )
