"""Broadcast and salted joins against lookup tables that are usually small but not guaranteed to be."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farelane.session import materialize

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024

# A join key with more rows than this is hot. Any key outside the top 10,000 has under 0.01% of all rows.
HOT_KEY_ROW_THRESHOLD = 100_000
_MAX_HOT_KEYS = 10_000


def collect_if_small(rows: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect `rows` as an Arrow table if it is within the broadcast limits, otherwise return None.

    For rows that exceed the per-row byte budget, executors initially send only the size. These rows
    are collected only once the whole table is known to fit.
    """
    max_rows = BROADCAST_ROWS if max_rows is None else max_rows
    non_numeric_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0))
            for name in non_numeric_cols
        ),
        F.lit(0),
    )
    row_if_small = F.when(
        row_bytes <= BROADCAST_BYTES // (max_rows + 1),
        F.struct("*").cast(rows.schema.toNullable()),
    )
    sizes, collected_rows = (
        rows.select(row_bytes, row_if_small).limit(max_rows + 1).toArrow().columns
    )
    if len(sizes) > max_rows or sizes.to_numpy().sum() > BROADCAST_BYTES:
        return None
    table = (
        rows.limit(max_rows).toArrow()
        if collected_rows.null_count
        else pa.table([collected_rows], ["row"]).flatten()
    )
    return (
        table.rename_columns(rows.columns) if table.nbytes <= BROADCAST_BYTES else None
    )


def salted_join(
    rows: DataFrame,
    join_keys: Sequence[str],
    *right_dfs: DataFrame,
    how: str = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join `rows` to each of `right_dfs`, salting the hot keys of `rows` to mitigate skew.

    A first pass counts rows per key, including null keys. Each hot key gets one salt value per
    `HOT_KEY_ROW_THRESHOLD` rows, and only its matching rows in `right_dfs` are replicated. Without hot keys
    this is a plain join. To skip the counting pass, supply `sizes`, a table of the keys and their `count`.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(dict(rows.dtypes)[name]) for name in join_keys]
    )
    key_counts = (
        rows.groupBy(key_hash).count()
        if sizes is None
        else sizes.select(key_hash, "count")
    )
    hot_keys = (
        key_counts.filter(F.col("count") > HOT_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("count"))
        .head(_MAX_HOT_KEYS)
    )
    if hot_keys:
        key_count_pairs = rows.sparkSession.tvf.explode(
            F.from_json(F.lit(json.dumps(hot_keys)), "array<array<bigint>>")
        )
        hot_keys_df = F.broadcast(
            key_count_pairs.select(
                F.get("col", 0).alias("_hot_key"), F.get("col", 1).alias("_hot_rows")
            )
        )
        num_salts = F.coalesce(
            F.ceil(F.col("_hot_rows") / HOT_KEY_ROW_THRESHOLD), F.lit(1)
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return df.join(hot_keys_df, key_hash == F.col("_hot_key"), "left").select(
                *df.columns, salt.alias("_salt")
            )

        # Salt by partition ID: unlike a row hash, it distributes exact duplicates, and unlike a
        # random number, it is deterministic across task retries.
        rows, join_keys = add_salt(rows, F.spark_partition_id() % num_salts), [
            *join_keys,
            "_salt",
        ]
        right_dfs = [
            add_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
            for right_df in right_dfs
        ]
    for right_df in right_dfs:
        rows = rows.join(right_df, list(join_keys), how)
    return rows.drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is broadcast if small enough, and otherwise materialized for a salted join."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        local_table = collect_if_small(table)
        if local_table is None:
            return cls(materialize(table), is_small=False)
        return cls(
            table.sparkSession.createDataFrame(local_table, table.schema.toNullable()),
            is_small=True,
        )

    def narrow(self, transform: Callable[..., DataFrame], *args: object) -> Lookup:
        """Return a lookup with a filter, projection or aggregation applied. `transform` must not grow the table."""
        return replace(self, table=transform(self.table, *args))

    def attach(
        self, rows: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Left or inner join `rows` to the lookup table."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(join_keys), how)
        return salted_join(rows, join_keys, self.table, how=how)
