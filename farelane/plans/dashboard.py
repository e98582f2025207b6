"""Chart data and form options for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.dashboard import refresh_charts
from farelane.operators import insights
from farelane.session import new_work_dir
from farelane.sources.tables import BOOKING_TABLES, table, read_tables


def dashboard_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data for the four charts: fares by class, ages by gender, top routes and hotel prices."""
    return refresh_charts(
        *read_tables(spark, data_dir, *BOOKING_TABLES), new_work_dir(spark, "dashboard")
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare quartiles, whiskers and outlier counts per flight class."""
    return insights.fare_box_plot_stats(table(spark, data_dir, "flights"))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the fare quartiles per flight class using single-pass sketches."""
    return insights.approx_fare_quartiles(table(spark, data_dir, "flights"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose fare falls outside the IQR fences of their class."""
    output_columns = (
        "travel_code",
        "user_code",
        "origin",
        "destination",
        "flight_type",
        "flight_date",
        "price",
    )
    return insights.fare_outliers(
        table(spark, data_dir, "flights").select(*output_columns)
    )


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by gender and five-year age bin."""
    return insights.age_bins(table(spark, data_dir, "users"))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all routes by flight count."""
    return insights.rank_routes(
        insights.flights_per_route(table(spark, data_dir, "flights"))
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by flight count."""
    return insights.busiest_routes(table(spark, data_dir, "flights"))


def approx_route_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and approximate distinct users per route, since one shared account can inflate flight counts."""
    return insights.travellers_per_route(table(spark, data_dir, "flights"))


def place_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean nightly hotel price per place."""
    return insights.avg_hotel_prices(table(spark, data_dir, "hotels"))


def form_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for each form field."""
    return insights.field_options(*read_tables(spark, data_dir, *BOOKING_TABLES))


def destination_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price form's destination options for each origin."""
    return insights.destination_choices(table(spark, data_dir, "flights"))
