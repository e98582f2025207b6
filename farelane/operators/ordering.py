"""Row numbers and running aggregates that scale to groups of any size.

A plain window processes a whole group in one task. Here the rows are range-partitioned by group and
sort keys instead, so a large group spans many partitions. The window is evaluated per partition, then
combined with the aggregate of the group's preceding partitions, joined from a table with one row per
group and partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.session import materialize

SortOrder = Sequence[Column | str]


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add `output_col`, a bigint row number that starts at 1 within each group."""
    return with_running_sum(df, output_col, F.lit(1), order_by, by)


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the running sum of a non-null `value` within each group, including the current row."""
    return _with_running_aggregate(
        df,
        output_col,
        value,
        order_by,
        by,
        F.sum,
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def with_running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the running maximum of `value` per group, including the current row and ignoring nulls."""
    return _with_running_aggregate(
        df, output_col, value, order_by, by, F.max, F.greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: SortOrder,
    by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both branches of the plan the same partitions.
    # The group key is a struct so that null keys match in the join.
    partition_cols = {
        "_group": F.struct(F.lit(0), *by),
        "_slice": F.spark_partition_id(),
    }
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumns(partition_cols)
    )

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial_df = partitioned_df.withColumn(
        output_col, aggregate(value).over(running_window)
    )
    if partitioned_df.rdd.getNumPartitions() <= 1:
        return partial_df.drop(*partition_cols)

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned_df.groupBy(*partition_cols)
        .agg(aggregate(value).alias("_total"))
        .select(
            *partition_cols,
            aggregate(F.col("_total")).over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    joined_df = partial_df.join(prefix_aggregates, list(partition_cols), "left")
    return joined_df.select(
        *df.columns, combine(F.col(output_col), F.col("_carried")).alias(output_col)
    )
