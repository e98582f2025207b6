"""Clean raw flights into a table that passes validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.dates import parse_any_date, parse_date
from farelane.functions.numbers import finite_or_null
from farelane.operators.flight_features import with_normalized_dates
from farelane.session import working_tables
from farelane.storage.versions import publish_atomically


def clean_flights(flights: DataFrame, output: str) -> DataFrame:
    """Normalize free-form dates and quarantine flights that still have missing or invalid values.

    Publishes `flights` and `quarantine` atomically as one version of `output/cleaned`. `flights` feeds
    the training and scoring jobs; its `outcome` is `clean`, or `repaired` if the date was normalized.
    `quarantine` holds the remaining rows unchanged, with `faulty_columns` listing the columns that are
    null, non-finite or an unparseable date. Returns the union of both tables, with typed dates.
    """
    column_checks = [
        F.when(value.isNull(), name)
        for name, value in _parse_model_inputs(flights).items()
    ]
    outcome = (
        F.when(F.size("faulty_columns") > 0, "quarantined")
        .when(parse_date(F.col("flight_date")).isNull(), "repaired")
        .otherwise("clean")
    )
    validated = flights.withColumn(
        "faulty_columns", F.array_compact(F.array(*column_checks))
    ).withColumn("outcome", outcome)
    with working_tables(flights.sparkSession) as materialize:
        validated, is_invalid = (
            materialize(validated),
            F.col("outcome") == "quarantined",
        )
        accepted = with_normalized_dates(
            validated.filter(~is_invalid).drop("faulty_columns")
        )
        published = publish_atomically(
            {"flights": accepted, "quarantine": validated.filter(is_invalid)},
            f"{output}/cleaned",
        )
    all_flights = (
        published["flights"]
        .withColumn("faulty_columns", F.array())
        .unionByName(published["quarantine"])
    )
    return all_flights.withColumns(_parse_model_inputs(flights))


def _parse_model_inputs(flights: DataFrame) -> dict[str, Column]:
    """Map each column to its model input expression, which is null for missing, non-finite or unparseable values."""
    exprs = {
        name: finite_or_null(name) if dtype in ("float", "double") else F.col(name)
        for name, dtype in flights.dtypes
    }
    return exprs | {"flight_date": parse_any_date(F.col("flight_date").cast("string"))}
