"""Streaming jobs that score and monitor incoming requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.models.bundle import load_fare_model
from farelane.models.fares import answer_requests
from farelane.recommender.scoring import Recommender
from farelane.recommender.state import RecommenderState
from farelane.sources.price_requests import pricing_requests, request_records
from farelane.storage.load_table import IncrementalTable
from farelane.streaming.runner import start_deduplicated_stream

_OUTCOME_KEY = ("hour_start", "endpoint", "outcome")


def start_pricing(
    requests: DataFrame, model_path: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that prices each request record and writes to `price_answers`. The model is loaded once."""
    spark = requests.sparkSession
    predict = partial(answer_requests, model=load_fare_model(spark, model_path))
    return start_deduplicated_stream(
        pricing_requests(requests),
        predict,
        price_answers(spark, output),
        output,
        interval,
    )


def price_answers(spark: SparkSession, output: str) -> IncrementalTable:
    schema = "request_id bigint, record_index int, endpoint string, predicted_price double, error_code string"
    return IncrementalTable(spark, f"{output}/answers", schema)


def start_monitoring(
    requests: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts records and requests by hour received, endpoint and outcome in `outcome_counts`."""
    table = outcome_counts(requests.sparkSession, output)
    return start_deduplicated_stream(
        pricing_requests(requests), _count_outcomes, table, output, interval
    )


def outcome_counts(spark: SparkSession, output: str) -> IncrementalTable:
    def sum_counts(counts_df: DataFrame) -> DataFrame:
        # Each request is counted in only one batch, so the distinct counts are additive too.
        return counts_df.groupBy(*_OUTCOME_KEY).agg(
            *[F.sum(c).alias(c) for c in ("record_count", "request_count")]
        )

    schema = "hour_start timestamp_ntz, endpoint string, outcome string, record_count bigint, request_count bigint"
    return IncrementalTable(spark, f"{output}/outcomes", schema, sum_counts)


def start_recommending(
    requests: DataFrame, state_path: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that writes recommendations to `place_answers`. The recommender state is loaded once."""
    spark = requests.sparkSession
    recommender = Recommender(RecommenderState.load(spark, state_path))
    return start_deduplicated_stream(
        requests, recommender.answer, place_answers(spark, output), output, interval
    )


def place_answers(spark: SparkSession, output: str) -> IncrementalTable:
    schema = "request_id bigint, place_rank int, user_code bigint, place string, score double, basis string"
    return IncrementalTable(spark, f"{output}/answers", schema)


def _count_outcomes(requests: DataFrame) -> DataFrame:
    # Truncate to the hour manually, because `date_trunc` would convert through the session time zone.
    midnight = F.col("received_at").cast("date").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("received_at"), midnight)
    return (
        request_records(requests)
        .withColumns(
            {"hour_start": hour_start, "outcome": F.coalesce("error_code", F.lit("ok"))}
        )
        .groupBy(*_OUTCOME_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("request_id").alias("request_count"),
        )
    )
