"""Jobs that build, serve and refresh the place recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.recommender import reports
from farelane.recommender.scoring import TOP_N, Recommender
from farelane.recommender.state import RecommenderState, count_stays
from farelane.recommender.weights import Weights
from farelane.session import create_local_dataframe, materialize
from farelane.storage.load_table import UpsertTable
from farelane.storage.versions import VersionLog, publish, publish_atomically


def build_state(hotels: DataFrame, output: str) -> RecommenderState:
    """Build the recommender state, commit it to `output/state`, and return the reloaded state."""
    spark = hotels.sparkSession
    return RecommenderState.load(
        spark,
        VersionLog(spark, f"{output}/state").commit(
            RecommenderState.build(hotels).save
        ),
    )


def recommend_for_all_users(
    users: DataFrame,
    state_path: str,
    output: str,
    top_n: int = TOP_N,
    collab_weight: float = Weights.collab,
    price_weight: float = Weights.price,
) -> DataFrame:
    """Generate every traveller's recommendations from the saved state and write them to `output/recommendations`."""
    state = RecommenderState.load(users.sparkSession, state_path)
    recommendations = Recommender(
        state, Weights(collab_weight, price_weight)
    ).recommend(users, top_n)
    return publish(recommendations, f"{output}/recommendations")


def recommend_for_user(
    spark: SparkSession, state_path: str, user_code: int, top_n: int = TOP_N
) -> DataFrame:
    """Return one traveller's recommendations from the saved state, with nightly prices, ordered by rank."""
    traveller = create_local_dataframe(spark, [(user_code,)], "user_code bigint")
    state = RecommenderState.load(spark, state_path).of_traveller(user_code)
    return reports.with_nightly_price(
        Recommender(state).recommend(traveller, top_n), state
    ).orderBy("place_rank")


def write_cards(users: DataFrame, state_path: str, output: str) -> DataFrame:
    """Build every traveller's dashboard card from the saved state and write the cards to `output/cards`."""
    recommender = Recommender(RecommenderState.load(users.sparkSession, state_path))
    return publish(reports.build_traveller_cards(users, recommender), f"{output}/cards")


def export_stay_matrix(hotels: DataFrame, output: str) -> DataFrame:
    """Write the wide `matrix` of stay counts and its ordered `places` together to `output/stay_matrix`."""
    matrix, places = reports.pivot_stay_counts(materialize(count_stays(hotels)))
    return publish_atomically(
        {"matrix": matrix, "places": places}, f"{output}/stay_matrix"
    )["matrix"]


def refresh(
    users: DataFrame, new_hotels: DataFrame, load_id: str, output: str
) -> DataFrame:
    """Merge a batch of hotel stays into `output/state`, upsert the recommendations, and return the changes.

    The first load builds the state. State, changes and recommendations are committed in that order under
    `load_id`, so retries are idempotent: replaying an interrupted load completes only the remaining steps.
    """
    spark = users.sparkSession
    state_log = VersionLog(spark, f"{output}/state")
    recommendations_table = stored_lists(spark, output)

    def write_state(path: str) -> None:
        if state_log.committed:
            RecommenderState.load(spark, state_log.committed[-1].folder).merge(
                new_hotels
            ).save(path)
        else:
            RecommenderState.build(new_hotels).save(path)

    state = RecommenderState.load(spark, state_log.commit_once(load_id, write_state))

    def write_changes(path: str) -> None:
        reports.diff_recommendations(
            read_recommendations(spark, output), Recommender(state).recommend(users)
        ).write.parquet(path)

    changes = spark.read.parquet(
        VersionLog(spark, f"{output}/changes").commit_once(load_id, write_changes)
    )
    recommendations_table.apply(
        load_id, changes.withColumnRenamed("new_place", "place")
    )
    return changes


def read_recommendations(spark: SparkSession, output: str) -> DataFrame:
    """Read the current recommendations that `refresh` maintains under `output`."""
    # A deleted rank is stored as a tombstone (null place), which supersedes rows from earlier loads.
    return stored_lists(spark, output).read().filter(F.col("place").isNotNull())


def stored_lists(spark: SparkSession, output: str) -> UpsertTable:
    schema = "user_code bigint, place_rank int, place string"
    return UpsertTable(spark, f"{output}/lists", schema, ["user_code", "place_rank"])
