"""Per-traveller features aggregated from flight and hotel bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import finite_or_null
from farelane.operators.lookup import salted_join
from farelane.session import repartition_by_keys

# The traveller model's input columns, in feature vector order.
TRAVELLER_CATEGORICAL_COLUMNS = ("company",)
TRAVELLER_NUMERIC_COLUMNS = (
    "age",
    "total_flights",
    "avg_flight_price",
    "avg_flight_distance",
    "avg_flight_time",
    "pct_first_class",
    "pct_economic",
    "n_unique_routes",
    "n_unique_agencies",
    "total_hotel_stays",
    "avg_hotel_price",
    "avg_stay_days",
    "avg_total_spend",
    "n_unique_places",
)

HOTEL_PARTIAL_AGGREGATE_SCHEMA = (
    "user_code bigint, place string, booked_stays bigint, price_sum double, price_count bigint, "
    "stay_days_sum double, stay_days_count bigint, total_sum double, total_count bigint, last_loaded_at timestamp_ntz"
)
_HOTEL_MEANS = {
    "price": "avg_hotel_price",
    "stay_days": "avg_stay_days",
    "total": "avg_total_spend",
}


def build_flight_profiles(flights: DataFrame) -> DataFrame:
    """Aggregate flights to one row per traveller. `flights` may be a streaming DataFrame.

    Class proportions are relative to all of the traveller's rows. Despite its name, `n_unique_routes`
    counts distinct origins, for compatibility with saved models.
    """

    def count_distinct(col_name: str) -> Column:
        # Collect each traveller's cities or agencies: DISTINCT aggregates would triple the rows and fail on streams.
        return F.size(F.collect_set(col_name)).cast("bigint")

    def compute_class_proportion(flight_type: str) -> Column:
        return F.avg(F.col("flight_type").eqNullSafe(flight_type).cast("double"))

    flights = flights.filter(F.col("user_code").isNotNull())
    if not flights.isStreaming:
        # Salt by partition ID so that a shared account (a hot key) is distributed across many tasks.
        flights = repartition_by_keys(flights, "user_code", F.spark_partition_id())
    return flights.groupBy("user_code").agg(
        F.count("travel_code").alias("total_flights"),
        F.avg(finite_or_null("price")).alias("avg_flight_price"),
        F.avg(finite_or_null("distance_km")).alias("avg_flight_distance"),
        F.avg(finite_or_null("flight_hours")).alias("avg_flight_time"),
        compute_class_proportion("firstClass").alias("pct_first_class"),
        compute_class_proportion("economic").alias("pct_economic"),
        count_distinct("origin").alias("n_unique_routes"),
        count_distinct("agency").alias("n_unique_agencies"),
    )


def build_hotel_partial_aggregates(hotels: DataFrame) -> DataFrame:
    """Convert each stay to partial aggregates (sums and counts), which, unlike means, can be merged across loads."""
    measure_cols = []
    for name in _HOTEL_MEANS:
        value = finite_or_null(F.col(name).cast("double"))
        measure_cols += [
            value.alias(f"{name}_sum"),
            value.isNotNull().cast("bigint").alias(f"{name}_count"),
        ]
    return hotels.filter(F.col("user_code").isNotNull()).select(
        "user_code",
        "place",
        F.col("travel_code").isNotNull().cast("bigint").alias("booked_stays"),
        *measure_cols,
        F.col("loaded_at").alias("last_loaded_at"),
    )


def merge_hotel_tallies(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates per traveller and place, the coarsest grain that keeps distinct place counts exact."""
    measure_cols = partial_aggregates.drop(
        "user_code", "place", "last_loaded_at"
    ).columns
    return partial_aggregates.groupBy("user_code", "place").agg(
        *[F.sum(name).alias(name) for name in measure_cols],
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def build_hotel_profiles(partial_aggregates: DataFrame) -> DataFrame:
    """Return one row per traveller with hotel bookings, from merged or unmerged partial aggregates."""
    means = [
        F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")).alias(name)
        for measure, name in _HOTEL_MEANS.items()
    ]
    return partial_aggregates.groupBy("user_code").agg(
        F.sum("booked_stays").alias("total_hotel_stays"),
        *means,
        F.count_distinct("place").alias("n_unique_places"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def build_traveller_features(
    users: DataFrame, flights: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Join traveller features to every row of `users`. Numeric nulls are filled with 0; string nulls are kept.

    Bookings are aggregated to one row per traveller before the join, so a shared account with
    millions of flights does not skew it.
    """
    return (
        salted_join(
            users,
            ["user_code"],
            build_flight_profiles(flights),
            build_hotel_profiles(build_hotel_partial_aggregates(hotels)),
        )
        .select("row_no", "user_code", "company", "gender", *TRAVELLER_NUMERIC_COLUMNS)
        .fillna(0, subset=list(TRAVELLER_NUMERIC_COLUMNS))
    )


def build_traveller_lookup(users: DataFrame) -> DataFrame:
    """Deduplicate users by `user_code`, keeping the name, company and age from the lowest `row_no`."""
    first_row = F.min_by(F.struct("user_name", "company", "age"), "row_no")
    valid_users = users.filter(F.col("user_code").isNotNull())
    return (
        valid_users.groupBy("user_code")
        .agg(first_row.alias("first"))
        .select("user_code", "first.*")
    )


def home_cities(flights: DataFrame) -> DataFrame:
    """Return each traveller's most frequent origin city, breaking ties by name."""
    departure_counts = (
        flights.dropna(subset=["user_code", "origin"])
        .groupBy("user_code", "origin")
        .count()
    )
    most_frequent_origin = F.min(F.struct(-F.col("count"), "origin"))["origin"]
    return departure_counts.groupBy("user_code").agg(
        most_frequent_origin.alias("home_city")
    )
