"""Serving and monitoring of the fare model."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.jobs import scoring
from farelane.models import fares, monitoring
from farelane.models.bundle import load_fare_model
from farelane.models.encoding import FARE_INPUTS, Encoding
from farelane.models.weight_tables import FareWeights
from farelane.operators import metrics
from farelane.operators.flight_features import get_usable_flights, with_request_features
from farelane.session import new_work_dir
from farelane.sources.price_requests import (
    good_records,
    pricing_requests,
    request_records,
)
from farelane.sources.tables import table, table_path

# Flight date used for precomputed fare quotes.
QUOTE_DATE = datetime.date(2025, 1, 15)


def parse_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged request payloads into typed flight records, with an error code for each invalid record."""
    return _records(spark, data_dir).drop("received_at", "endpoint")


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode valid request records as at serving time, using the encoding fitted on the flights."""
    encoding = Encoding.fit(
        get_usable_flights(table(spark, data_dir, "flights")), FARE_INPUTS
    )
    encoded = encoding.encode(
        with_request_features(good_records(_records(spark, data_dir)))
    )
    one_hot_indices = encoding.hot_slots().alias("hot_slots")
    return encoded.select(
        "request_id", "record_index", one_hot_indices, *FARE_INPUTS.scaled_columns
    )


def score_single_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted fare or an error for each single-record request."""
    requests = table(spark, data_dir, "price_requests")
    return scoring.answer_single_requests(
        requests, _model_path(data_dir), new_work_dir(spark, "answers")
    )


def score_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a predicted fare or an error for each batch request record, identified by its index."""
    requests = table(spark, data_dir, "price_requests")
    return scoring.score_batch_records(
        requests, _model_path(data_dir), new_work_dir(spark, "answers")
    )


def write_batch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON response per batch request, with results in input order, and read the responses back."""
    requests = table(spark, data_dir, "price_requests")
    return scoring.respond_to_batches(
        requests, _model_path(data_dir), new_work_dir(spark, "responses")
    )


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested cities, classes and agencies that have no weight in the model."""
    return fares.unseen_categories(
        _records(spark, data_dir), table(spark, data_dir, "price_weights")
    )


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every booked flight with its predicted fare and residual."""
    flights = table(spark, data_dir, "flights")
    return scoring.score_bookings(
        flights, _model_path(data_dir), new_work_dir(spark, "scored-flights")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the current flights and check whether it still passes the quality gate."""
    errors = metrics.regression_errors(_predict_flight_fares(spark, data_dir)).select(
        "scored_rows", *metrics.rounded_errors()
    )
    return errors.withColumn("passes_gate", metrics.meets_r2_threshold(F.col("r2")))


def price_error_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per route to find where the model performs worst."""
    return metrics.regression_errors(
        _predict_flight_fares(spark, data_dir), by=["origin", "destination"]
    )


def route_fare_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the price form's fares for every flown route, class and agency on `QUOTE_DATE`."""
    flights = table(spark, data_dir, "flights")
    return scoring.write_fare_grid(
        flights, _model_path(data_dir), QUOTE_DATE, new_work_dir(spark, "fare-grid")
    )


def replay_refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected records with their invalid fields, scoring those rejected only for a free-form date."""
    requests = table(spark, data_dir, "price_requests")
    return scoring.replay_rejected_records(
        requests, _model_path(data_dir), new_work_dir(spark, "replay")
    )


def request_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between each day's requests and the training flights."""
    return monitoring.compute_feature_drift(
        table(spark, data_dir, "flights"), _records(spark, data_dir)
    )


def price_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each fare model feature on the flights."""
    model = FareWeights(table(spark, data_dir, "price_weights"))
    return monitoring.compute_permutation_importance(
        table(spark, data_dir, "flights"), model
    )


def _model_path(data_dir: str) -> str:
    return table_path(data_dir, "price_weights")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_records(pricing_requests(table(spark, data_dir, "price_requests")))


def _predict_flight_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.price_flights(
        table(spark, data_dir, "flights"), load_fare_model(spark, _model_path(data_dir))
    )
