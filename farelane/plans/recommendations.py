"""State, recommendations and reports for the place recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.jobs import recommending
from farelane.models.bundle import load_fare_model
from farelane.models.fares import fare_grid
from farelane.plans.fare_serving import QUOTE_DATE
from farelane.recommender import reports
from farelane.recommender.backtest import compute_hit_rates
from farelane.recommender.joined_scoring import top_places_from_neighbours
from farelane.recommender.scoring import TOP_N, Recommender
from farelane.recommender.similarity import find_similar_place_pairs
from farelane.recommender.state import RecommenderState, count_stays
from farelane.session import new_work_dir
from farelane.sources.tables import table, table_path

# The backtest trains on stays loaded before this date.
BACKTEST_START_DATE = "2024-07-01"
# The incremental refresh treats stays loaded on or after this date as new.
REFRESH_START_DATE = "2024-12-01"


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays per user and visited place."""
    return count_stays(table(spark, data_dir, "hotels"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visited places in descending order of stay count."""
    return reports.build_travel_histories(interaction_counts(spark, data_dir))


def stay_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the user-by-place matrix of stay counts in wide, zero-filled format."""
    return recommending.export_stay_matrix(
        table(spark, data_dir, "hotels"), new_work_dir(spark, "stay-matrix")
    )


def user_place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage per user, flagging cold-start users and those who have visited every place."""
    return reports.compute_catalog_coverage(
        table(spark, data_dir, "users"), interaction_counts(spark, data_dir)
    )


def build_recommender_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the recommender state, then read back all its entries."""
    return recommending.build_state(
        table(spark, data_dir, "hotels"), new_work_dir(spark, "recommender")
    ).entries()


def place_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank places by stay count (the cold-start ranking), with their visitor counts and prices."""
    return reports.rank_places_by_popularity(_build_state(spark, data_dir))


def user_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean nightly price and budget, scaled from 0 (cheapest place) to 1 (most expensive)."""
    return _build_state(spark, data_dir).user_prices.select(
        "user_code", "avg_price", "budget"
    )


def recommend_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unvisited places per user, falling back to the most popular for cold-start users."""
    output_dir = new_work_dir(spark, "recommender")
    recommending.build_state(table(spark, data_dir, "hotels"), output_dir)
    return recommending.recommend_for_all_users(
        table(spark, data_dir, "users"), f"{output_dir}/state", output_dir
    )


def traveller_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's dashboard card: profile, visited places, and recommendations with nightly prices."""
    output_dir = new_work_dir(spark, "recommender")
    recommending.build_state(table(spark, data_dir, "hotels"), output_dir)
    return recommending.write_cards(
        table(spark, data_dir, "users"), f"{output_dir}/state", output_dir
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new stays into the saved state and return the recommendations that changed."""
    users = table(spark, data_dir, "users")
    output_dir = new_work_dir(spark, "recommender")
    historical_stays, new_stays = _split_stays_by_date(
        spark, data_dir, REFRESH_START_DATE
    )
    recommending.refresh(users, historical_stays, "history", output_dir)
    return recommending.refresh(users, new_stays, REFRESH_START_DATE, output_dir)


def similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each place's neighbours by item-item similarity, based on shared visitors."""
    return reports.build_neighbour_table(_build_state(spark, data_dir))


def approx_place_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar place pairs approximately, avoiding a full comparison of the longest user histories."""
    return find_similar_place_pairs(interaction_counts(spark, data_dir))


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both score components for every user and unvisited place."""
    return Recommender(_build_state(spark, data_dir)).explain()


def recommender_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recommender and preview recommendations for its first five users as a sanity check."""
    return reports.preview_recommendations(_build_state(spark, data_dir))


def recommend_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend from each visited place's ten nearest neighbours, to scale to very large catalogs."""
    return top_places_from_neighbours(_build_state(spark, data_dir), TOP_N)


def recommender_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hit rates of the recommender and a popularity baseline on later stays."""
    return compute_hit_rates(
        *_split_stays_by_date(spark, data_dir, BACKTEST_START_DATE)
    )


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each place is recommended, alongside its popularity and price."""
    state = _build_state(spark, data_dir)
    return reports.compute_recommendation_reach(
        Recommender(state).recommend(table(spark, data_dir, "users")), state
    )


def recommendation_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with the mean nightly price of its place."""
    state = _build_state(spark, data_dir)
    return reports.with_nightly_price(
        Recommender(state).recommend(table(spark, data_dir, "users")), state
    )


def recommended_trip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation with its nightly price and the cheapest economy fare from the user's usual origin."""
    flights = table(spark, data_dir, "flights")
    state = _build_state(spark, data_dir)
    grid = fare_grid(
        flights,
        load_fare_model(spark, table_path(data_dir, "price_weights")),
        QUOTE_DATE,
    )
    recommendations = Recommender(state).recommend(table(spark, data_dir, "users"))
    return reports.build_trip_quotes(
        recommendations, state, flights, grid.filter(F.col("flight_type") == "economic")
    )


def _build_state(spark: SparkSession, data_dir: str) -> RecommenderState:
    return RecommenderState.build(table(spark, data_dir, "hotels"))


def _split_stays_by_date(
    spark: SparkSession, data_dir: str, cutoff_date: str
) -> tuple[DataFrame, DataFrame]:
    hotels = table(spark, data_dir, "hotels")
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    return hotels.filter(is_before_cutoff), hotels.filter(~is_before_cutoff)
