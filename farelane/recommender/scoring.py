"""Batch recommendation scoring.

The score for a user and place is a weighted sum of two components, each between 0 and 1:

- `collab_score`: the sum over visited places of stay count times similarity to the candidate place
  (`collab_raw`), normalized by the maximum over the user's unvisited places;
- `affinity`: one minus the absolute difference between the user's budget and the place's scaled
  price, or 0 if either is missing.

Visited places are never recommended. Cold-start users (no stays) get the most popular places. Scores
that are equal after rounding half up to nine decimals are tied, and ties are broken by place name.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.lookup import salted_join
from farelane.recommender.joined_scoring import JoinScorer, with_rounded_affinity
from farelane.recommender.matrix_scoring import (
    MatrixScorer,
    collect_catalog_if_broadcastable,
    fits_as_matrix,
)
from farelane.recommender.state import RecommenderState
from farelane.recommender.weights import Weights

TOP_N = 3

# A joined row costs about as much as 100 matrix cells, so joins are cheaper below this similarity matrix density.
SPARSE_DENSITY_THRESHOLD = 0.01


class Scorer(Protocol):
    """Scoring strategy interface. All implementations return the same results."""

    def top_places(self, state: RecommenderState, target_users: DataFrame) -> DataFrame:
        """Return each target user's `top_n` places. Users without stays get popular places with a null score."""

    def unvisited_scores(self, state: RecommenderState) -> DataFrame:
        """Return all score components for each user with stays and each place they have not visited."""


def choose_scoring(state: RecommenderState, weights: Weights) -> Scorer:
    """Choose a scorer: full matrix for a small catalog, split matrix for a large dense one, and otherwise joins."""
    places = collect_catalog_if_broadcastable(state)
    if places is not None and fits_as_matrix(places):
        return MatrixScorer.whole(state, weights, places)
    if (
        places is None
        or state.is_narrowed
        or state.similarities.count() < SPARSE_DENSITY_THRESHOLD * len(places) ** 2
    ):
        return JoinScorer(weights)
    return MatrixScorer.split(state, weights, places)


class Recommender:
    """Generates recommendations from a state, using the scoring strategy suited to its catalog."""

    def __init__(self, state: RecommenderState, weights: Weights = Weights()):
        self.state = state
        self.weights = weights
        self._scoring = choose_scoring(state, weights)

    def recommend(self, users: DataFrame, top_n: int = TOP_N) -> DataFrame:
        """Recommend up to `top_n` places for each distinct non-null `user_code`.

        Output columns: `user_code`, `place_rank` (starting at 1), `place`, `score` and `basis`.
        `basis` is either `hybrid` or `popular`; `popular` rows have a null score.
        """
        target_users = users.select("user_code").dropna().distinct()
        return self._top_places(
            self.state, target_users.withColumn("top_n", F.lit(top_n).cast("bigint"))
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Like `recommend`, but per `request_id`, each with its own `top_n`. A null `user_code` gets popular places.

        Each user is scored only once, using the largest `top_n` among their requests.
        """
        # Wrapping the join key in a struct makes it null-safe, so requests without a user still match.
        user_key = F.struct("user_code").alias("asker")
        normalized = requests.select(
            "request_id", "user_code", F.coalesce("top_n", F.lit(TOP_N)).alias("top_n")
        )
        target_users = normalized.groupBy("user_code").agg(
            F.max("top_n").alias("top_n")
        )
        ranked = self._top_places(self.state.narrowed_to(target_users), target_users)
        return (
            salted_join(
                normalized.select(user_key, "request_id", "top_n"),
                ["asker"],
                ranked.select(user_key, "*"),
                how="inner",
            )
            .filter(F.col("place_rank") <= F.col("top_n"))
            .select("request_id", "place_rank", "user_code", "place", "score", "basis")
        )

    def explain(self) -> DataFrame:
        """Return the score components for each user with stays and each place they have not visited."""
        return with_rounded_affinity(
            self._scoring.unvisited_scores(self.state), self.weights
        )

    def _top_places(
        self, state: RecommenderState, target_users: DataFrame
    ) -> DataFrame:
        ranked = self._scoring.top_places(state, target_users)
        return ranked.withColumn(
            "basis", F.when(F.isnull("score"), "popular").otherwise("hybrid")
        )
