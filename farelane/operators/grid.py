"""Dense, zero-filled grids for the few reports that must list combinations absent from the data.

Grids are only used for output: measures are aggregated sparsely and joined onto the grid at the
end, so the cost here is proportional to the size of the report itself.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.operators.lookup import collect_if_small

# An axis with up to this many rows is exploded inline, avoiding a shuffle.
MAX_INLINE_AXIS_ROWS = 100


def cross_join_axis(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join `df` with `axis`, keeping the columns of both."""
    spark = df.sparkSession
    local_axis = collect_if_small(axis, MAX_INLINE_AXIS_ROWS)
    if local_axis is not None:
        axis_array = (
            spark.createDataFrame(local_axis, axis.schema)
            .agg(F.collect_list(F.struct(*axis.columns)))
            .scalar()
        )
        return df.withColumn("_axis", axis_array).select(*df.columns, F.inline("_axis"))

    # For a large axis, hash both sides into buckets so that each task joins a few bucket pairs.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = 2 * math.isqrt(num_partitions)

    def bucket_and_replicate(
        input_df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return input_df.select(
            "*",
            F.pmod(F.hash(*input_df.columns), F.lit(num_buckets)).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(replica_col),
        ).repartition(num_partitions, "_down", "_across")

    joined_df = bucket_and_replicate(df, "_down", "_across").join(
        bucket_and_replicate(axis, "_across", "_down"), ["_down", "_across"]
    )
    return joined_df.drop("_down", "_across")
