"""Walk-forward backtest of a fare model that is retrained every quarter."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.models import least_squares
from farelane.models.encoding import FARE_INPUTS, Encoding
from farelane.models.training_set import TrainingSet
from farelane.operators.flight_features import get_usable_flights
from farelane.operators.lookup import Lookup
from farelane.operators.metrics import regression_errors
from farelane.operators.quality import MIN_ROWS
from farelane.session import (
    create_local_dataframe,
    materialize,
    materialize_as_parquet,
    ensure_parallelism,
)


class _QuarterFit(NamedTuple):
    quarter_start: datetime.date
    train_rows: int
    quarter_rows: int
    line: least_squares.Line


def quarterly_backtest(flights: DataFrame, min_train_rows: int = MIN_ROWS) -> DataFrame:
    """Return error metrics per `loaded_at` quarter for a least-squares model fitted on all earlier usable flights.

    Quarters with fewer than `min_train_rows` earlier rows are skipped. Rows with a category missing
    from the training data are counted as `unseen_rows` and not scored. One scan computes the
    sufficient statistics for all fits, and a second scores all quarters.
    """
    spark, inputs = flights.sparkSession, FARE_INPUTS
    quarter = F.trunc(F.col("loaded_at").cast("date"), "quarter").alias("quarter_start")
    usable_flights = ensure_parallelism(get_usable_flights(flights))
    df = materialize_as_parquet(
        usable_flights.select(*inputs.categories, *inputs.numbers, "price", quarter)
    )
    # Least-squares predictions are scale-invariant, so all quarters share one encoding. It never uses the label.
    encoding = Encoding.fit(df, inputs)
    fits = list(
        _fit_quarters(
            TrainingSet(df, "price", encoding.fitted_rows, encoding, ()),
            max(min_train_rows, 1),
        )
    )

    row_counts = create_local_dataframe(
        spark,
        [fit[:3] for fit in fits],
        "quarter_start date, train_rows bigint, quarter_rows bigint",
    )
    errors = regression_errors(
        _with_predictions(encoding.encode(df), fits), by=["quarter_start"]
    )
    scored_count = F.coalesce("scored_rows", F.lit(0))
    count_cols = scored_count.alias("scored_rows"), (
        F.col("quarter_rows") - scored_count
    ).alias("unseen_rows")
    metrics_df = row_counts.join(errors, "quarter_start", "left")
    return metrics_df.select(
        "quarter_start", "train_rows", *count_cols, "mae", "rmse", "r2"
    )


def _fit_quarters(
    training_set: TrainingSet, min_train_rows: int
) -> Iterator[_QuarterFit]:
    """Fit a linear model for each quarter with at least `min_train_rows` earlier rows."""
    quarter = F.col("quarter_start")
    num_features = training_set.encoding.size
    sums = None
    if num_features and least_squares.is_direct(training_set):
        sums = materialize(
            least_squares.summed_products(training_set, by=["quarter_start"])
        )
    train_rows, cumulative_products = 0, np.zeros(())
    for start, count in sorted(training_set.rows.groupBy(quarter).count().collect()):
        if train_rows >= min_train_rows:
            history = replace(
                training_set,
                rows=training_set.rows.filter(quarter < start),
                size=train_rows,
            )
            model = (
                least_squares.fit(history)
                if sums is None
                else least_squares.solve(cumulative_products)
            )
            yield _QuarterFit(start, train_rows, count, model)
        train_rows += count
        if sums is not None:
            cumulative_products = cumulative_products + least_squares.as_matrix(
                sums.filter(quarter == start), num_features
            )


def _with_predictions(encoded: DataFrame, fits: list[_QuarterFit]) -> DataFrame:
    """Return the rows of the fitted quarters with `predicted_price`, which is null for categories unseen in training."""
    spark = encoded.sparkSession
    inputs = FARE_INPUTS
    num_numeric = len(FARE_INPUTS.numbers)
    model_rows = [(fit.quarter_start, *fit.line) for fit in fits]
    models = create_local_dataframe(
        spark, model_rows, "quarter_start date, weights array<double>, intercept double"
    )
    slopes = Lookup.of(
        models.withColumn("slopes", F.slice("weights", -num_numeric, num_numeric)).drop(
            "weights"
        )
    )

    active_slots = encoded.select(
        "quarter_start", F.explode(F.array(*inputs.slot_columns)).alias("slot")
    )
    first_seen = active_slots.groupBy("slot").agg(
        F.min("quarter_start").alias("first_used")
    )
    weights = models.select(
        "quarter_start", F.posexplode("weights").alias("slot", "weight")
    ).join(first_seen, "slot")
    effects = Lookup.of(
        weights.filter(F.col("first_used") < F.col("quarter_start")).drop("first_used")
    )

    def join_category_effect(df: DataFrame, slot: str) -> DataFrame:
        lookup = effects.narrow(
            lambda table: table.withColumnsRenamed(
                {"slot": slot, "weight": f"{slot}_effect"}
            )
        )
        return lookup.attach(df, ["quarter_start", slot])

    terms = [F.col(f"{slot}_effect") for slot in inputs.slot_columns]
    terms += [
        F.col("slopes")[i] * F.col(name) for i, name in enumerate(inputs.scaled_columns)
    ]
    joined = reduce(
        join_category_effect,
        inputs.slot_columns,
        slopes.attach(encoded, ["quarter_start"], "inner"),
    )
    return joined.withColumn("predicted_price", sum(terms, F.col("intercept")))
