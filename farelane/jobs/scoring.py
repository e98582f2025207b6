"""Scoring jobs that load a saved model once and apply it. `model_path` points to a bundle or a weight table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.numbers import finite_or_null
from farelane.models import fares
from farelane.models.bundle import load_classifier, load_fare_model
from farelane.models.weight_tables import MAX_CLASSES
from farelane.operators.flight_features import (
    FLIGHT_SUMMARY_COLUMNS,
    with_normalized_dates,
)
from farelane.operators.profiles import build_traveller_features
from farelane.session import create_local_dataframe, working_tables
from farelane.sources.price_requests import (
    BATCH_ENDPOINT,
    SINGLE_ENDPOINT,
    pricing_requests,
    refused_records,
)
from farelane.sources.tables import SCHEMAS
from farelane.storage.versions import publish, publish_atomically


def answer_single_requests(
    request_log: DataFrame, model_path: str, output: str, human_dates: bool = False
) -> DataFrame:
    """Write one JSON response per single-record request, including errors, to `output/answers`."""
    model = load_fare_model(request_log.sparkSession, model_path)
    responses = fares.answer_requests(
        pricing_requests(request_log, SINGLE_ENDPOINT), model, human_dates
    )
    result = responses.select(
        "request_id", "predicted_price", "model_used", "error_code", "missing_fields"
    )
    return publish(result, f"{output}/answers", "json")


def score_batch_records(
    request_log: DataFrame, model_path: str, output: str, human_dates: bool = False
) -> DataFrame:
    """Write the predicted price or error for each batch request record to `output/batch_records`."""
    model = load_fare_model(request_log.sparkSession, model_path)
    responses = fares.answer_requests(
        pricing_requests(request_log, BATCH_ENDPOINT), model, human_dates
    )
    result = responses.select(
        "request_id", "record_index", "predicted_price", "error_code", "missing_fields"
    )
    return publish(result, f"{output}/batch_records")


def respond_to_batches(
    request_log: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Write one JSON document per batch request to `output/responses`."""
    model = load_fare_model(request_log.sparkSession, model_path)
    responses = fares.batch_responses(
        pricing_requests(request_log, BATCH_ENDPOINT), model
    )
    return publish(responses, f"{output}/responses", "json")


def score_request_body(
    spark: SparkSession, model_path: str, body: str, human_dates: bool = False
) -> DataFrame:
    """Score a JSON flight record or array of records, listing each rejected record's errors in `faults`."""
    endpoint = BATCH_ENDPOINT if body.lstrip().startswith("[") else SINGLE_ENDPOINT
    request = create_local_dataframe(
        spark, [(0, None, endpoint, body)], SCHEMAS["price_requests"]
    )
    validation_errors = F.when(F.col("error_code").isNotNull(), F.col("faults")).alias(
        "faults"
    )
    return (
        fares.answer_requests(request, load_fare_model(spark, model_path), human_dates)
        .join(
            refused_records(request).select("record_index", "faults"),
            "record_index",
            "left",
        )
        .select(
            "record_index",
            "predicted_price",
            "model_used",
            "error_code",
            validation_errors,
        )
        .orderBy("record_index")
    )


def replay_rejected_records(
    request_log: DataFrame, model_path: str, output: str
) -> DataFrame:
    """List each rejected record's validation errors, and score those rejected only for a free-form date.

    Publishes the `recovered` and `refused` tables atomically to `output/replay` and returns their union.
    """
    spark = request_log.sparkSession
    scored = fares.quote(
        refused_records(pricing_requests(request_log)),
        load_fare_model(spark, model_path),
    )
    price = finite_or_null("predicted_price").alias("predicted_price")
    with working_tables(spark) as materialize:
        replayed = materialize(
            scored.select("request_id", "record_index", "error_code", "faults", price)
        )
        has_price = F.col("predicted_price").isNotNull()
        tables = {
            "recovered": replayed.filter(has_price),
            "refused": replayed.filter(~has_price),
        }
        published = publish_atomically(tables, f"{output}/replay")
    return published["recovered"].union(published["refused"])


def score_bookings(
    flights: DataFrame, model_path: str, output: str, human_dates: bool = False
) -> DataFrame:
    """Write every flight with its predicted fare and residual to `output/scored_flights`."""
    flights = with_normalized_dates(flights) if human_dates else flights
    scored = fares.price_flights(
        flights, load_fare_model(flights.sparkSession, model_path)
    )
    return publish(
        scored.select(*FLIGHT_SUMMARY_COLUMNS, "predicted_price", "residual"),
        f"{output}/scored_flights",
    )


def write_fare_grid(
    flights: DataFrame, model_path: str, travel_day: datetime.date, output: str
) -> DataFrame:
    """Precompute the price form's fare predictions for one travel day and write them to `output/fare_grid`."""
    model = load_fare_model(flights.sparkSession, model_path)
    return publish(fares.fare_grid(flights, model, travel_day), f"{output}/fare_grid")


def predict_traveller_classes(
    users: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    model_path: str,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Return the recorded `gender`, the predicted gender and its probability for each row of `users`."""
    classifier = load_classifier(users.sparkSession, model_path, max_classes)
    scored = classifier.predict(
        build_traveller_features(users, flights, hotels), "predicted_gender"
    )
    return scored.select(
        "row_no", "user_code", "gender", "predicted_gender", "top_probability"
    )


def classify_travellers(
    users: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    model_path: str,
    output: str,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Write every traveller's predicted class to `output/classified_travellers`."""
    predictions = predict_traveller_classes(
        users, flights, hotels, model_path, max_classes
    )
    return publish(predictions, f"{output}/classified_travellers")
