"""Feature engineering for the fare model, shared by training and serving."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.dates import (
    calendar_features,
    format_date,
    parse_date,
    parse_free_form_date,
)
from farelane.functions.numbers import finite_or_null
from farelane.operators.quantiles import SKETCH_ACCURACY, exact_quantiles, value_counts

# The fare model's input columns, in feature vector order.
FARE_CATEGORICAL_COLUMNS = ("origin", "destination", "flight_type", "agency")
FARE_NUMERIC_COLUMNS = (
    "flight_hours",
    "distance_km",
    "month",
    "day_of_week",
    "is_weekend",
    "quarter",
    "distance_per_hour",
)

# Flight columns reported alongside the predicted fare.
FLIGHT_SUMMARY_COLUMNS = (
    "travel_code",
    *FARE_CATEGORICAL_COLUMNS,
    "flight_date",
    "price",
)


def route_label() -> Column:
    """Return the label `origin -> destination`, or null if either column is null."""
    return F.concat("origin", F.lit(" -> "), "destination")


def speed() -> Column:
    """Return the speed in km/h, or null if either input is missing or the duration is 0."""
    return F.try_divide(finite_or_null("distance_km"), finite_or_null("flight_hours"))


def median_speed(flights: DataFrame, approximate: bool = False) -> float | None:
    """Return the median non-null speed. The approximation takes one pass and does not shuffle the values."""
    if approximate:
        median_row = flights.agg(
            F.percentile_approx(speed(), 0.5, SKETCH_ACCURACY)
        ).first()
    else:
        median_row = exact_quantiles(
            value_counts(flights, speed()), {"median": 0.5}
        ).first()
    return median_row[0] if median_row else None


def with_imputed_speed(flights: DataFrame, approximate: bool = False) -> DataFrame:
    """Null out non-finite numbers and add `distance_per_hour`, with median-filled rows flagged as `imputed`."""
    fill_value = F.lit(median_speed(flights, approximate)).cast("double")
    cleaned_cols = {
        name: finite_or_null(name) for name in ("price", "flight_hours", "distance_km")
    }
    return flights.withColumns(
        {
            **cleaned_cols,
            "imputed": speed().isNull(),
            "distance_per_hour": F.coalesce(speed(), fill_value),
        }
    )


def with_normalized_dates(flights: DataFrame) -> DataFrame:
    """Reformat dates that only the free-form parser accepts as MM/DD/YYYY. Other values are unchanged."""
    raw_date = F.col("flight_date").cast("string")
    normalized_date = F.when(
        parse_date(raw_date).isNull(), format_date(parse_free_form_date(raw_date))
    )
    return flights.withColumn("flight_date", F.coalesce(normalized_date, raw_date))


def with_flight_features(flights: DataFrame) -> DataFrame:
    """Parse the date of each booked flight and add calendar features, a route label and imputed speed.

    No rows are dropped; `usable` flags those that have a price and every model input.
    """
    return (
        with_imputed_speed(flights)
        .withColumn("flight_date", parse_date(F.col("flight_date")))
        .withColumns(
            {**calendar_features(F.col("flight_date")), "route": route_label()}
        )
        .withColumn("usable", F.col("price").isNotNull() & has_fare_inputs())
    )


def get_usable_flights(flights: DataFrame) -> DataFrame:
    """Return the rows of `with_flight_features` that are usable for training."""
    return with_flight_features(flights).filter("usable")


def with_request_features(records: DataFrame) -> DataFrame:
    """Add the derived features to records that already have a typed `flight_date`. Nothing is imputed."""
    return records.withColumns(
        {**calendar_features(F.col("flight_date")), "distance_per_hour": speed()}
    )


def has_fare_inputs() -> Column:
    """Check that all columns required by the fare model are non-null, once features have been derived."""
    required_cols = (
        *FARE_CATEGORICAL_COLUMNS,
        "flight_hours",
        "distance_km",
        "distance_per_hour",
        "flight_date",
    )
    return reduce(operator.and_, [F.col(name).isNotNull() for name in required_cols])
