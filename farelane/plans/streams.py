"""Plans that run each streaming job over all available input and return its persisted output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs.recommending import build_state
from farelane.operators.insights import rank_routes
from farelane.session import new_work_dir
from farelane.sources.tables import table, table_path, read_table_stream
from farelane.streaming import bookings, requests


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request record exactly once and return its predicted fare or error."""
    stream_df = read_table_stream(spark, data_dir, "price_requests")
    output_dir = new_work_dir(spark, "pricing")
    requests.start_pricing(
        stream_df, table_path(data_dir, "price_weights"), output_dir
    ).awaitTermination()
    return requests.price_answers(spark, output_dir).read()


def stream_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price service records and requests by hour, endpoint and outcome."""
    output_dir = new_work_dir(spark, "monitoring")
    requests.start_monitoring(
        read_table_stream(spark, data_dir, "price_requests"), output_dir
    ).awaitTermination()
    return requests.outcome_counts(spark, output_dir).read()


def stream_place_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve incoming recommendation requests from the saved recommender state."""
    stream_df = read_table_stream(spark, data_dir, "place_requests")
    output_dir = new_work_dir(spark, "recommending")
    build_state(table(spark, data_dir, "hotels"), output_dir)
    requests.start_recommending(
        stream_df, f"{output_dir}/state", output_dir
    ).awaitTermination()
    return requests.place_answers(spark, output_dir).read()


def stream_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest flight files and return each file's validation result with a summary of its stored rows."""
    output_dir = new_work_dir(spark, "file-intake")
    bookings.start_file_ingestion(
        read_table_stream(spark, data_dir, "csv_files"), output_dir
    ).awaitTermination()
    return bookings.FlightStore(spark, output_dir).summary()


def stream_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count flights per route as bookings are loaded, then rank the routes."""
    output_dir = new_work_dir(spark, "route-counts")
    bookings.start_route_counts(
        read_table_stream(spark, data_dir, "flights"), output_dir
    ).awaitTermination()
    return rank_routes(bookings.route_counts(spark, output_dir).read())


def stream_flight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each traveller's flight profile as bookings are loaded."""
    output_dir = new_work_dir(spark, "flight-profiles")
    bookings.start_profiles(
        read_table_stream(spark, data_dir, "flights"), output_dir
    ).awaitTermination()
    return bookings.stored_profiles(spark, output_dir).read()
