"""Streaming jobs that update flight tables from incoming bookings and CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.operators.insights import flights_per_route
from farelane.operators.lookup import Lookup
from farelane.operators.profiles import build_flight_profiles
from farelane.operators.quality import PASSED, flight_file_verdicts
from farelane.session import materialize, run_concurrently, ensure_parallelism
from farelane.sources.csv_files import LAYOUTS, records_from_texts, typed_rows
from farelane.storage.load_table import IncrementalTable, UpsertTable
from farelane.streaming.runner import start, start_upserts


def start_route_counts(
    flights: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into `route_counts`. Late data is included; state is one count per route."""
    return start_upserts(
        flights_per_route(flights),
        route_counts(flights.sparkSession, output),
        output,
        interval,
    )


def route_counts(spark: SparkSession, output: str) -> UpsertTable:
    schema = "origin string, destination string, flight_count bigint"
    return UpsertTable(
        spark, f"{output}/route_counts", schema, ["origin", "destination"]
    )


def start_profiles(
    flights: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts into `stored_profiles`. Each batch writes only the users with flights in it."""
    return start_upserts(
        build_flight_profiles(flights),
        stored_profiles(flights.sparkSession, output),
        output,
        interval,
    )


def stored_profiles(spark: SparkSession, output: str) -> UpsertTable:
    schema = (
        "user_code bigint, total_flights bigint, avg_flight_price double, avg_flight_distance double, "
        "avg_flight_time double, pct_first_class double, pct_economic double, n_unique_routes bigint, "
        "n_unique_agencies bigint"
    )
    return UpsertTable(spark, f"{output}/flight_profiles", schema, ["user_code"])


def accepted_flights(spark: SparkSession, output: str) -> IncrementalTable:
    schema = (
        "file_id bigint, travel_code bigint, user_code bigint, origin string, destination string, "
        "flight_type string, price double, flight_hours double, distance_km double, agency string, flight_date date"
    )
    return IncrementalTable(spark, f"{output}/flights", schema)


def quarantined_files(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output}/quarantine", "file_id bigint, verdict string, csv_text string"
    )


def file_verdicts(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output}/verdicts", "file_id bigint, verdict string"
    )


class FlightStore:
    """Stores typed rows of valid files in `flights`, rejected files in `quarantine` and all results in `verdicts`."""

    def __init__(self, spark: SparkSession, output: str):
        self.flights = accepted_flights(spark, output)
        self.quarantine = quarantined_files(spark, output)
        self.verdicts = file_verdicts(spark, output)

    def admit(self, files_df: DataFrame, batch_id: int) -> None:
        """Validate a batch of files, then load or quarantine each file in full."""
        layout = LAYOUTS["flights"]
        is_valid = F.col("verdict") == PASSED
        verdicts = Lookup.of(
            materialize(flight_file_verdicts(files_df).select("file_id", "verdict"))
        )
        checked_df = verdicts.attach(
            ensure_parallelism(files_df.select("file_id", "csv_text")),
            ["file_id"],
            "inner",
        )
        accepted_df = typed_rows(
            records_from_texts(checked_df.filter(is_valid), layout), layout
        )
        write_tasks = [
            lambda: self.flights.apply(batch_id, accepted_df),
            lambda: self.quarantine.apply(batch_id, checked_df.filter(~is_valid)),
        ]
        run_concurrently(files_df.sparkSession, write_tasks)
        self.verdicts.apply(batch_id, verdicts.table)

    def summary(self) -> DataFrame:
        """Return each file's verdict with the count, total price and date range of its stored rows."""
        file_stats_df = (
            self.flights.read()
            .groupBy("file_id")
            .agg(
                F.count("*").alias("stored_rows"),
                F.sum("price").alias("total_price"),
                F.min("flight_date").alias("first_date"),
                F.max("flight_date").alias("last_date"),
            )
        )
        return (
            self.verdicts.read()
            .join(file_stats_df, "file_id", "left")
            .fillna(0, subset=["stored_rows"])
        )


def start_file_ingestion(
    files_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that ingests flight files into the `FlightStore` at `output`."""
    store = FlightStore(files_df.sparkSession, output)
    return start(
        files_df.filter(F.col("dataset") == "flights"), output, store.admit, interval
    )
