"""Exact quantiles computed without loading a large group's values into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.lookup import Lookup
from farelane.operators.ordering import with_running_sum
from farelane.session import materialize

# Spark's built-in `percentile` keeps a group's distinct values in memory, so it is only used up to this limit.
MAX_IN_MEMORY_VALUES = 50_000

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
SKETCH_ACCURACY = 4_000


def value_counts(df: DataFrame, value: Column, by: Sequence[str] = ()) -> DataFrame:
    """Return a materialized table of each distinct non-null `value` and its `frequency` per group."""
    values = df.select(*by, value.alias("value")).filter(F.col("value").isNotNull())
    return materialize(
        values.groupBy(*by, "value").agg(F.count("*").alias("frequency"))
    )


def exact_quantiles(
    counts: DataFrame, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles from `value_counts` output, with one row per group and one column per quantile.

    The quantile for probability p is the value at zero-based position p * (n - 1) of the sorted
    values, with linear interpolation.
    """
    counts = counts.withColumn("_key", F.struct(F.lit(0), *by))
    if counts.count() <= MAX_IN_MEMORY_VALUES:
        quantiles_df = counts.groupBy("_key").agg(
            F.percentile("value", list(quantiles.values()), F.col("frequency"))
        )
    else:
        quantiles_df = _quantiles_by_rank(counts, list(quantiles.values()))
    return quantiles_df.toDF("_key", "found").select(
        *[f"_key.{key}" for key in by],
        *[F.col("found")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def _quantiles_by_rank(counts: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    group_sizes = Lookup.of(
        counts.groupBy("_key").agg(F.sum("frequency").alias("size"))
    )
    cumulative_df = with_running_sum(
        counts, "through", F.col("frequency"), ["value"], ["_key"]
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, F.col("value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("size") - 1) * probability
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + F.first(position - F.floor(position)) * (upper - lower)

    return (
        group_sizes.attach(cumulative_df, ["_key"], "inner")
        .groupBy("_key")
        .agg(F.array(*map(interpolate_quantile, probabilities)))
    )
