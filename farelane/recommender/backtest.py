"""Backtest the recommender against a popularity baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.recommender.joined_scoring import get_popular_unvisited_places
from farelane.recommender.scoring import TOP_N, Recommender
from farelane.recommender.state import RecommenderState, count_stays
from farelane.session import materialize


def compute_hit_rates(
    train_df: DataFrame, test_df: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return one row of metrics each for the `hybrid` and `popular` strategies, fitted on `train_df` only.

    Travellers are evaluated if they have a stay in `train_df` and visit a new place in `test_df`.
    A hit is a recommendation that matches one of those new places.
    """
    join_keys = ["user_code", "place"]
    state = RecommenderState.build(train_df)
    new_places_df = materialize(
        count_stays(test_df)
        .select(*join_keys)
        .join(state.interactions, join_keys, "left_anti")
        .join(
            state.interactions.select("user_code").distinct(), "user_code", "left_semi"
        )
    )
    eval_users_df = new_places_df.select("user_code").distinct()

    def evaluate_strategy(strategy: str, recs_df: DataFrame) -> DataFrame:
        best_ranks_df = (
            new_places_df.join(recs_df, join_keys, "left")
            .groupBy("user_code")
            .agg(F.min("place_rank").alias("rank"))
        )
        return best_ranks_df.agg(
            F.lit(strategy).alias("strategy"),
            F.count("*").alias("evaluated_users"),
            F.count("rank").alias("hit_users"),
            F.try_divide(F.count("rank"), F.count("*")).alias("hit_rate"),
            F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias(
                "mean_reciprocal_rank"
            ),
        )

    hybrid_df = Recommender(state).recommend(eval_users_df, top_n)
    popular_df = get_popular_unvisited_places(
        state, eval_users_df.withColumn("top_n", F.lit(top_n))
    )
    return evaluate_strategy("hybrid", hybrid_df).unionByName(
        evaluate_strategy("popular", popular_df)
    )
