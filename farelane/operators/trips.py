"""Deduplicate flight legs and aggregate bookings into trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.dates import parse_date
from farelane.functions.numbers import finite_or_null
from farelane.session import repartition_by_keys

TRIP_KEY = ("travel_code", "user_code")
LEG_KEY = ("travel_code", "origin", "destination")

# Deduplication keeps each leg's first row when sorted by these columns, descending with nulls last.
_LEG_ORDER_COLUMNS = ("loaded_at", "price", "user_code", "flight_date")


def aggregate_trip_totals(flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Compute the leg count, stay count, costs and date range of each trip.

    The two tables are unioned and aggregated rather than joined, to avoid fan-out between legs and stays.
    """

    def normalize_bookings(
        df: DataFrame, is_leg: bool, cost_col: str, date_col: str
    ) -> DataFrame:
        valid_df = df.filter(
            F.col("travel_code").isNotNull() & F.col("user_code").isNotNull()
        )
        return valid_df.select(
            *TRIP_KEY,
            F.lit(is_leg).alias("is_leg"),
            finite_or_null(cost_col).alias("cost"),
            parse_date(F.col(date_col)).alias("day"),
        )

    def sum_cost_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cost"))), F.lit(0.0))

    is_leg = F.col("is_leg")
    return (
        normalize_bookings(flights, True, "price", "flight_date")
        .unionByName(normalize_bookings(hotels, False, "total", "stay_date"))
        .groupBy(*TRIP_KEY)
        .agg(
            F.count_if(is_leg).alias("leg_count"),
            F.count_if(~is_leg).alias("stay_count"),
            sum_cost_where(is_leg).alias("flight_cost"),
            sum_cost_where(~is_leg).alias("hotel_cost"),
            (sum_cost_where(is_leg) + sum_cost_where(~is_leg)).alias("trip_cost"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def has_leg_key() -> Column:
    return (
        F.col("travel_code").isNotNull()
        & F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
    )


def current_legs(flights: DataFrame) -> DataFrame:
    """Deduplicate to one full row per leg, by latest load, then highest price. Non-finite prices become null.

    The other columns break any remaining ties, so the result never depends on row order.
    Nearly every leg has a single row, so map-side sorting and aggregation would not reduce the shuffle.
    """
    tiebreaker_cols = flights.drop(*LEG_KEY, *_LEG_ORDER_COLUMNS).columns
    return (
        repartition_by_keys(
            flights.withColumn("price", finite_or_null("price")), *LEG_KEY
        )
        .groupBy(*LEG_KEY)
        .agg(F.max(F.struct(*_LEG_ORDER_COLUMNS, *tiebreaker_cols)).alias("current"))
        .select(*LEG_KEY, "current.*")
        .select(*flights.columns)
    )
