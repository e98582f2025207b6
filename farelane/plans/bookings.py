"""Ingestion, validation and aggregation of the booking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.dates import format_date, parse_any_date, parse_date
from farelane.jobs import cleaning, ingestion
from farelane.operators import quality, trips
from farelane.session import new_work_dir
from farelane.sources.tables import BOOKING_TABLES, table, read_tables


def load_flights_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight CSV files into one typed DataFrame, regardless of each file's column order."""
    return _load_csv_dataset(spark, data_dir, "flights")


def load_hotels_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hotel CSV files into one typed DataFrame, regardless of each file's column order."""
    return _load_csv_dataset(spark, data_dir, "hotels")


def load_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user CSV files into one typed DataFrame; the gender `none` is not treated as null."""
    return _load_csv_dataset(spark, data_dir, "users")


def validate_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each flight file for training: all required columns, no missing values and enough rows."""
    return ingestion.validate_deliveries(
        table(spark, data_dir, "csv_files"), new_work_dir(spark, "validation")
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value and row-count checks for each column of the booking tables."""
    return quality.missing_values(
        {name: table(spark, data_dir, name) for name in BOOKING_TABLES}
    )


def booking_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations: unknown users, stays without flights, duplicate user codes, multi-hotel places."""
    return quality.link_audit(*read_tables(spark, data_dir, *BOOKING_TABLES))


def parse_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct flight date string with its row count and parsed date (null if unparseable)."""
    parsed = _count_flights_by_date_text(spark, data_dir).withColumn(
        "parsed_date", parse_date(F.col("date_text"))
    )
    return parsed.withColumn("display_date", format_date(F.col("parsed_date")))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string leniently, setting `reading` to strict, free_form or unreadable."""
    text = F.col("date_text")
    parsed = F.col("parsed_date")
    parse_mode = F.when(parse_date(text).isNotNull(), "strict").when(
        parsed.isNotNull(), "free_form"
    )
    return (
        _count_flights_by_date_text(spark, data_dir)
        .withColumn("parsed_date", parse_any_date(text))
        .withColumn("reading", parse_mode.otherwise("unreadable"))
    )


def clean_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flight as clean, repaired by parsing a free-form date, or quarantined with its invalid columns."""
    return cleaning.clean_flights(
        table(spark, data_dir, "flights"), new_work_dir(spark, "cleaning")
    )


def trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flight cost, hotel cost and date range of each trip."""
    return trips.aggregate_trip_totals(
        *read_tables(spark, data_dir, "flights", "hotels")
    )


def upsert_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert flights in yearly batches and return the latest record for each leg."""
    output_dir = new_work_dir(spark, "legs")
    ingestion.backfill(
        ingestion.upsert_legs, table(spark, data_dir, "flights"), output_dir
    )
    legs = ingestion.stored_legs(spark, output_dir).read()
    return legs.select(*trips.LEG_KEY, "user_code", "flight_date", "price", "loaded_at")


def merge_hotel_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hotel stays in yearly batches and return each user's hotel profile."""
    output_dir = new_work_dir(spark, "hotel-profiles")
    ingestion.backfill(
        ingestion.update_hotel_profiles, table(spark, data_dir, "hotels"), output_dir
    )
    return ingestion.read_hotel_profiles(spark, output_dir)


def _load_csv_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return ingestion.load_deliveries(
        table(spark, data_dir, "csv_files"), dataset, new_work_dir(spark, "csv")
    )


def _count_flights_by_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    flights_with_date = table(spark, data_dir, "flights").filter(
        F.col("flight_date").isNotNull()
    )
    return flights_with_date.groupBy(F.col("flight_date").alias("date_text")).agg(
        F.count("*").alias("flight_rows")
    )
