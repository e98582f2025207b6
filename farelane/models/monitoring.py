"""Production monitoring for the fare model: feature drift and permutation importance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.models.encoding import FARE_INPUTS, unpivot_inputs
from farelane.models.weight_tables import FareWeights
from farelane.operators.flight_features import get_usable_flights, with_request_features
from farelane.operators.lookup import Lookup
from farelane.operators.ordering import with_running_sum
from farelane.session import materialize
from farelane.sources.price_requests import good_records

# These features are binned by the deciles of the flight data. All others get one bin per value.
_CONTINUOUS_FEATURES = ("flight_hours", "distance_km", "distance_per_hour")
_NUM_BINS = 10

# Lower bound on bin proportions, so the PSI term stays finite when a bin is empty in one dataset.
_MIN_BIN_PROPORTION = 1e-4


def compute_feature_drift(flights: DataFrame, records: DataFrame) -> DataFrame:
    """Return the valid record count and population stability index (`psi`) per `request_day` and feature.

    PSI sums (p - q) * ln(p / q) over the bins present in either dataset, where p is the bin's proportion
    of the day's records and q is its proportion of the usable flights. It is null if there are no flights.
    """
    feature_values = unpivot_inputs(get_usable_flights(flights), FARE_INPUTS)
    counts = materialize(feature_values.groupBy("feature", "category", "value").count())
    flight_count = (
        counts.filter(F.col("feature") == _CONTINUOUS_FEATURES[0])
        .agg(F.sum("count"))
        .first()[0]
    )
    bin_col = _assign_bin(counts, flight_count or 0)
    join_keys = ["feature", "bin"]

    reference_bins = Lookup.of(
        counts.groupBy("feature", bin_col).agg(
            (F.sum("count") / F.lit(flight_count)).alias("q")
        )
    )
    requests = with_request_features(good_records(records)).withColumn(
        "request_day", F.col("received_at").cast("date")
    )
    observed_df = unpivot_inputs(requests, FARE_INPUTS, "request_day")
    observed_df = materialize(
        observed_df.groupBy("request_day", "feature", bin_col).count()
    )
    daily_totals = Lookup.of(
        observed_df.groupBy("request_day", "feature").agg(
            F.sum("count").alias("record_count")
        )
    )

    # Start from the PSI of a day with no records, then add a correction for each observed bin.
    # This avoids generating a row per day for bins that appear only in the flight data.
    empty_bin_term = _psi_term(F.lit(0.0), F.col("q"))
    initial_psi = reference_bins.narrow(
        lambda bins: bins.groupBy("feature").agg(F.sum(empty_bin_term).alias("start"))
    )
    psi_corrections = (
        reference_bins.attach(
            daily_totals.attach(observed_df, ["request_day", "feature"]), join_keys
        )
        .groupBy("request_day", "feature", "record_count")
        .agg(
            F.sum(
                _psi_term(F.col("count") / F.col("record_count"), F.col("q"))
                - empty_bin_term
            ).alias("change")
        )
    )
    psi = F.abs(F.col("start") + F.col("change"))
    return initial_psi.attach(psi_corrections, ["feature"]).select(
        "request_day", "feature", "record_count", psi.alias("psi")
    )


def compute_permutation_importance(flights: DataFrame, model: FareWeights) -> DataFrame:
    """Return, for each feature, the baseline RMSE, the RMSE with that feature permuted, and the difference.

    The model is additive, with one term per feature. Giving row i the feature value of row j makes its
    error `error_i + term_i - term_j`, whose mean square over all pairs can be derived from two variances.
    A single aggregation therefore gives the exact MSE over all permutations without permuting any data.
    """
    explained_df = model.explain(get_usable_flights(flights), "predicted_price")
    errors = explained_df.select(
        (F.col("price") - F.col("predicted_price")).alias("error"), "terms.*"
    )
    error = F.col("error")

    def compute_permuted_rmse(feature: str) -> Column:
        mse = F.var_pop(error + F.col(feature)) + F.var_pop(feature) + F.avg(error) ** 2
        return F.struct(
            F.lit(feature).alias("feature"), F.sqrt(mse).alias("shuffled_rmse")
        )

    metrics_df = errors.agg(
        F.count("*").alias("scored_rows"),
        F.sqrt(F.avg(error * error)).alias("base_rmse"),
        F.array(
            *map(compute_permuted_rmse, FARE_INPUTS.categories + FARE_INPUTS.numbers)
        ).alias("features"),
    )
    return (
        metrics_df.filter(F.col("scored_rows") > 0)
        .select("*", F.inline("features"))
        .select("feature", "scored_rows", "base_rmse", "shuffled_rmse")
        .withColumn("importance", F.col("shuffled_rmse") - F.col("base_rmse"))
    )


def _assign_bin(counts: DataFrame, flight_count: int) -> Column:
    """Return the `bin` of an `unpivot_inputs` row: the number of deciles below a continuous value, else the value."""
    continuous_df = counts.filter(F.col("feature").isin(*_CONTINUOUS_FEATURES))
    cumulative_df = with_running_sum(
        continuous_df, "through", F.col("count"), ["value"], ["feature"]
    )
    deciles = [
        F.min(F.when(F.col("through") * _NUM_BINS >= k * flight_count, F.col("value")))
        for k in range(1, _NUM_BINS)
    ]
    bin_value = F.col("value")
    for feature, *edges in cumulative_df.groupBy("feature").agg(*deciles).collect():
        bin_index = sum((F.col("value") > edge).cast("double") for edge in edges)
        bin_value = F.when(F.col("feature") == feature, bin_index).otherwise(bin_value)
    return F.coalesce("category", bin_value.cast("int").cast("string")).alias("bin")


def _psi_term(p: Column, q: Column) -> Column:
    p, q = (F.greatest(proportion, F.lit(_MIN_BIN_PROPORTION)) for proportion in (p, q))
    return (p - q) * F.log(p / q)
