"""Aggregations for the dashboard's charts and input fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import finite_or_null, is_finite
from farelane.operators.flight_features import route_label
from farelane.operators.grid import cross_join_axis
from farelane.operators.lookup import Lookup
from farelane.operators.ordering import with_row_number
from farelane.operators.quantiles import SKETCH_ACCURACY, exact_quantiles, value_counts
from farelane.session import materialize

QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def fare_box_plot_stats(flights: DataFrame) -> DataFrame:
    """Return box plot statistics per flight class: exact quartiles, whiskers and outlier count."""
    counts = _fare_counts(flights)
    fare = F.col("value")
    frequency = F.col("frequency")
    is_inlier = fare.between(F.col("low_fence"), F.col("high_fence"))
    return (
        _outlier_fences(counts)
        .attach(counts, ["flight_type"], "inner")
        .groupBy("flight_type")
        .agg(
            F.sum(frequency).alias("fare_count"),
            *[F.first(name).alias(name) for name in QUARTILES],
            F.min(F.when(is_inlier, fare)).alias("whisker_low"),
            F.max(F.when(is_inlier, fare)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("outlier_count"),
        )
    )


def fare_outliers(flights: DataFrame) -> DataFrame:
    """Return flights priced outside the IQR fences of their class, with the `side` and the `fence` crossed."""
    price = F.col("price")
    low_fence = F.col("low_fence")
    high_fence = F.col("high_fence")
    return (
        _outlier_fences(_fare_counts(flights))
        .attach(_filter_priced_flights(flights), ["flight_type"], "inner")
        .filter(~price.between(low_fence, high_fence))
        .select(
            *flights.columns,
            F.when(price < low_fence, "low").otherwise("high").alias("side"),
            F.when(price < low_fence, low_fence).otherwise(high_fence).alias("fence"),
        )
    )


def approx_fare_quartiles(
    flights: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return approximate quartiles per class from mergeable sketches, plus the exact minimum and maximum fare."""
    approx_quartiles = F.percentile_approx("price", list(QUARTILES.values()), accuracy)
    return (
        _filter_priced_flights(flights)
        .groupBy("flight_type")
        .agg(
            F.count("*").alias("fare_count"),
            F.min("price").alias("min_price"),
            *[approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("price").alias("max_price"),
        )
    )


def age_bins(users: DataFrame, bin_width: int = 5) -> DataFrame:
    """Count users per gender and age bin. `age_from` is the bin's inclusive lower bound."""
    age = F.col("age")
    grouped = users.dropna(subset=["gender", "age"]).groupBy(
        "gender", (age - F.pmod(age, bin_width)).alias("age_from")
    )
    return grouped.agg(F.count("*").alias("user_count"))


def avg_hotel_prices(hotels: DataFrame) -> DataFrame:
    """Return the mean nightly price per place, not weighted by nights, or null if the place has no prices."""
    return (
        hotels.dropna(subset=["place"])
        .groupBy("place")
        .agg(F.avg(finite_or_null("price")).alias("avg_price"))
    )


def flights_per_route(flights: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `flight_count` and any `extra_aggs` per directed route. `flights` may be a streaming DataFrame."""
    routes = flights.filter(
        F.col("origin").isNotNull() & F.col("destination").isNotNull()
    )
    return routes.groupBy("origin", "destination").agg(
        F.count("*").alias("flight_count"), *extra_aggs
    )


def travellers_per_route(flights: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Count flights and approximate distinct travellers per route. 13 bits give a standard error near 1.2%."""
    sketch = F.hll_sketch_agg("user_code", sketch_bits)
    # Union the sketch with itself for a deterministic result: an unmerged sketch's estimate depends on input order.
    return flights_per_route(
        flights, F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("travellers")
    )


def rank_routes(route_counts: DataFrame) -> DataFrame:
    """Label the routes and rank them by descending flight count, starting at 1."""
    ranked_df = with_row_number(route_counts, "route_rank", _route_rank_order())
    return ranked_df.select(
        "origin",
        "destination",
        route_label().alias("route"),
        "flight_count",
        F.col("route_rank").cast("int"),
    )


def busiest_routes(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by flight count without a full sort."""
    return rank_routes(
        flights_per_route(flights).orderBy(*_route_rank_order()).limit(top_n)
    )


def field_options(users: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Rank the distinct values of each input field: user codes numerically, the others lexicographically."""

    def unpivot_options(df: DataFrame, *col_names: str) -> DataFrame:
        string_df = df.select(*[F.col(name).cast("string") for name in col_names])
        return string_df.unpivot([], list(col_names), "field_name", "option_text")

    option_dfs = [
        unpivot_options(
            flights.select("origin", "flight_type", "agency").distinct(),
            "origin",
            "flight_type",
            "agency",
        ),
        unpivot_options(users, "user_code", "gender"),
        unpivot_options(hotels, "place"),
    ]
    numeric_sort_key = F.when(
        F.col("field_name") == "user_code", F.col("option_text").try_cast("bigint")
    )
    distinct_options = reduce(DataFrame.unionByName, option_dfs).dropna().distinct()
    return with_row_number(
        distinct_options,
        "option_rank",
        [numeric_sort_key, "option_text"],
        by=["field_name"],
    )


def destination_choices(flights: DataFrame) -> DataFrame:
    """List all other destinations for each origin, ranked by name, with flight counts (0 if never flown)."""
    origin = F.col("origin")
    destination = F.col("destination")
    route_counts = materialize(
        flights.groupBy("origin", "destination").agg(F.count("*").alias("flight_count"))
    )
    destinations = with_row_number(
        route_counts.select("destination").dropna().distinct(),
        "position",
        ["destination"],
    )
    origin_positions = destinations.toDF("origin", "own_position")
    origins = (
        route_counts.select("origin")
        .dropna()
        .distinct()
        .join(origin_positions, "origin", "left")
    )

    # The origin is excluded from its own list, so decrement the rank of the destinations after it.
    rank_offset = F.when(F.col("own_position") < F.col("position"), 1).otherwise(0)
    return (
        cross_join_axis(origins, destinations)
        .filter(origin != destination)
        .select(
            origin,
            destination,
            (F.col("position") - rank_offset).cast("int").alias("option_rank"),
        )
        .join(route_counts, ["origin", "destination"], "left")
        .fillna(0, subset=["flight_count"])
    )


def _filter_priced_flights(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("flight_type").isNotNull() & is_finite("price"))


def _fare_counts(flights: DataFrame) -> DataFrame:
    return value_counts(
        _filter_priced_flights(flights), F.col("price"), by=["flight_type"]
    )


def _outlier_fences(fare_counts: DataFrame) -> Lookup:
    q1, q3 = F.col("q1"), F.col("q3")
    iqr_margin = IQR_MULTIPLIER * (q3 - q1)
    # Round so that floating-point error cannot turn a fare exactly on a fence into an outlier.
    fences = {
        "low_fence": F.round(q1 - iqr_margin, 6),
        "high_fence": F.round(q3 + iqr_margin, 6),
    }
    return Lookup.of(
        exact_quantiles(fare_counts, QUARTILES, by=["flight_type"]).withColumns(fences)
    )


def _route_rank_order() -> list[Column]:
    return [F.desc("flight_count"), F.asc("origin"), F.asc("destination")]
