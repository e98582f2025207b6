"""Recommender reports for the dashboard and for maintainers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import format_money
from farelane.operators.grid import cross_join_axis
from farelane.operators.lookup import Lookup
from farelane.operators.ordering import with_row_number
from farelane.operators.profiles import home_cities, build_traveller_lookup
from farelane.recommender.joined_scoring import popularity_order, neighbour_rank
from farelane.recommender.scoring import Recommender
from farelane.recommender.state import RecommenderState
from farelane.session import materialize


def with_nightly_price(
    recommendations: DataFrame, state: RecommenderState
) -> DataFrame:
    """Add the mean `nightly_price` of each row's place."""
    price_lookup = Lookup.of(
        state.places.select("place", F.col("avg_price").alias("nightly_price"))
    )
    return price_lookup.attach(recommendations, ["place"]).select(
        *recommendations.columns, "nightly_price"
    )


def build_travel_histories(interactions: DataFrame) -> DataFrame:
    """Return each user's `visited` places as a comma-separated string, ordered by descending stay count."""
    places = _collect_sorted_list("place", -F.col("stays"))
    return interactions.groupBy("user_code").agg(
        F.array_join(places, ", ").alias("visited")
    )


def build_traveller_cards(users: DataFrame, recommender: Recommender) -> DataFrame:
    """Return each user's profile, visited places, and recommendations with formatted nightly prices."""
    recommendations = (
        with_nightly_price(recommender.recommend(users), recommender.state)
        .withColumn(
            "price_text", F.coalesce(format_money(F.col("nightly_price")), F.lit("n/a"))
        )
        .groupBy("user_code")
        .agg(
            _collect_sorted_list("place", "place_rank").alias("places"),
            _collect_sorted_list("price_text", "place_rank").alias("prices"),
        )
    )
    profiles = build_traveller_lookup(users)
    return (
        profiles.join(
            build_travel_histories(recommender.state.interactions), "user_code", "left"
        )
        .join(recommendations, "user_code", "left")
        .select(
            *profiles.columns,
            F.coalesce("visited", F.lit("")).alias("visited"),
            _coalesce_to_empty_array("places").alias("recommended"),
            _coalesce_to_empty_array("prices").alias("nightly_prices"),
            (F.col("visited").isNotNull() & F.col("places").isNull()).alias(
                "been_everywhere"
            ),
        )
    )


def preview_recommendations(state: RecommenderState, num_users: int = 5) -> DataFrame:
    """Return the visited and recommended places for the `num_users` lowest user codes."""
    preview_users = Lookup.of(
        state.interactions.select("user_code")
        .distinct()
        .orderBy("user_code")
        .limit(num_users)
    )
    stays = preview_users.attach(state.interactions, ["user_code"], "inner")
    visited = stays.groupBy("user_code").agg(
        _collect_sorted_list("place").alias("visited")
    )
    recommendations = Recommender(state.narrowed_to(preview_users.table)).recommend(
        preview_users.table
    )
    recommended_places = recommendations.groupBy("user_code").agg(
        _collect_sorted_list("place", "place_rank")
    )
    return visited.join(
        recommended_places.toDF("user_code", "places"), "user_code", "left"
    ).select(
        "user_code",
        "visited",
        F.lit(state.catalog.count()).cast("bigint").alias("catalog_places"),
        _coalesce_to_empty_array("places").alias("recommended"),
    )


def compute_catalog_coverage(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count the catalog places each user has visited and classify the user as cold, active or exhausted."""
    registered_users = users.select("user_code").dropna()
    catalog_size = interactions.agg(F.count_distinct("place")).scalar()
    visited = F.col("visited_places")
    user_state = (
        F.when(visited == 0, "cold")
        .when(visited == F.col("catalog_places"), "exhausted")
        .otherwise("active")
    )
    return (
        interactions.unionByName(registered_users, allowMissingColumns=True)
        .groupBy("user_code")
        .agg(
            F.bool_or(F.isnull("place")).alias("in_users"),
            F.coalesce(F.sum("stays"), F.lit(0)).alias("stay_count"),
            F.count("place").alias("visited_places"),
        )
        .withColumn("catalog_places", catalog_size)
        .withColumn("user_state", user_state)
    )


def build_neighbour_table(state: RecommenderState) -> DataFrame:
    """For each place, rank all other places by descending similarity, including those with no shared visitors."""
    places = state.catalog.select("place")
    return (
        cross_join_axis(places, places.toDF("other_place"))
        .filter(F.col("place") != F.col("other_place"))
        .join(state.similarities.drop("co_stays"), ["place", "other_place"], "left")
        .fillna(0)
        .withColumn("neighbour_rank", neighbour_rank())
    )


def pivot_stay_counts(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a zero-filled `stay_counts` array per user, and a mapping from zero-based `position` to `place`."""
    places = with_row_number(
        interactions.select("place").distinct(), "position", ["place"]
    )
    places = places.select(
        (F.col("position") - 1).cast("int").alias("position"), "place"
    )
    cells = F.col("cells")

    def zero_padding(position: Column, index: Column) -> Column:
        previous_position = F.coalesce(F.get(cells, index - 1)["position"], F.lit(-1))
        return F.array_repeat(F.lit(0).cast("bigint"), position - previous_position - 1)

    padded_cells = F.transform(
        cells,
        lambda cell, i: F.array_append(
            zero_padding(cell["position"], i), cell["stays"]
        ),
    )
    dense_counts = F.concat(
        F.flatten(padded_cells), zero_padding(F.lit(places.count()), F.size(cells))
    )
    matrix = (
        Lookup.of(places)
        .attach(interactions, ["place"], "inner")
        .groupBy("user_code")
        .agg(F.sort_array(F.collect_list(F.struct("position", "stays"))).alias("cells"))
        .select("user_code", dense_counts.alias("stay_counts"))
    )
    return matrix, places


def rank_places_by_popularity(state: RecommenderState) -> DataFrame:
    """Rank places by stay count, starting at 1, and include their visitor counts and mean and scaled prices."""
    ranked = with_row_number(state.catalog, "popularity_rank", popularity_order())
    place_rank = F.col("popularity_rank").cast("int")
    return ranked.select(
        "place", "stay_count", "visitors", place_rank, "avg_price", "scaled_price"
    )


def compute_recommendation_reach(
    recommendations: DataFrame, state: RecommenderState
) -> DataFrame:
    """Return how often each place is recommended, along with its popularity and price."""
    conditions = {
        "hybrid_offers": F.col("basis") == "hybrid",
        "popular_offers": F.col("basis") == "popular",
        "first_offers": F.col("place_rank") == 1,
    }
    counts = recommendations.groupBy("place").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    return (
        rank_places_by_popularity(state)
        .drop("scaled_price")
        .join(counts, "place", "left")
        .fillna(0, subset=list(conditions))
    )


def build_trip_quotes(
    recommendations: DataFrame,
    state: RecommenderState,
    flights: DataFrame,
    fares: DataFrame,
) -> DataFrame:
    """Return each recommendation with its nightly price and the lowest predicted fare from the user's home city."""
    cheapest_fares = (
        fares.groupBy(
            F.col("origin").alias("home_city"), F.col("destination").alias("place")
        )
        .agg(
            F.min(
                F.struct(F.col("predicted_price").alias("predicted_fare"), "agency")
            ).alias("cheapest")
        )
        .select("home_city", "place", "cheapest.*")
    )
    trips = materialize(
        with_nightly_price(recommendations, state).join(
            home_cities(flights), "user_code", "left"
        )
    )
    quotes = Lookup.of(cheapest_fares).attach(trips, ["home_city", "place"])
    return quotes.select(
        "user_code",
        "place_rank",
        "place",
        "home_city",
        "agency",
        "predicted_fare",
        "nightly_price",
    )


def diff_recommendations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each user's ranks whose place was `added`, `removed` or `replaced`. Scores are not compared."""
    join_keys = ["user_code", "place_rank"]
    old_place = F.col("old_place")
    new_place = F.col("new_place")
    change_kind = (
        F.when(old_place.isNull(), "added")
        .when(new_place.isNull(), "removed")
        .otherwise("replaced")
    )
    return (
        old_df.select(*join_keys, F.col("place").alias("old_place"))
        .join(
            new_df.select(*join_keys, F.col("place").alias("new_place")),
            join_keys,
            "full",
        )
        .filter(~old_place.eqNullSafe(new_place))
        .withColumn("change_kind", change_kind)
    )


def _collect_sorted_list(value_col: str, *order_by: Column | str) -> Column:
    """Collect a group's values into an array sorted by `order_by`, then by the value itself."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value_col)))[value_col]


def _coalesce_to_empty_array(array_col: str) -> Column:
    return F.coalesce(array_col, F.array().cast("array<string>"))
