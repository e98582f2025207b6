"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.llm.arrays import slice_by_size
from farelane.operators.lookup import salted_join
from farelane.session import Materializer, ship_library

T = TypeVar("T")

# Tasks process text in slices of this size, regardless of the session's Arrow batch size.
MAX_SLICE_BYTES = 4 * 1024 * 1024

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_column` value for each id.

    Ids are checked first, so if they are already unique the other columns are neither read nor shuffled.
    """
    df = df.where(F.col(id_column).isNotNull())
    if (
        not df.groupBy(F.col(id_column).alias("id"))
        .count()
        .where(F.col("count") > 1)
        .count()
    ):
        return df
    max_row = F.max_by(
        F.struct("*"), F.struct(content_column, F.to_json(F.struct("*")))
    )
    return (
        df.groupBy(F.col(id_column).alias("id"))
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def attach(df: DataFrame, id_column: str, results_df: DataFrame) -> DataFrame:
    """Left join `results_df` on its unique `id` column. Its other columns replace same-named columns in `df`."""
    result_columns = [name for name in results_df.columns if name != "id"]
    return df.drop(*result_columns).join(
        results_df.select(F.col("id").alias(id_column), *result_columns),
        id_column,
        "left",
    )


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Mark the narrow side of a join as the build side of a shuffle hash join.

    This avoids sorting the wide side. It also prevents broadcasting the narrow side, which grows
    with the corpus, so a test run on a small dataset uses the same plan as a large corpus.
    """
    return narrow_df.hint("shuffle_hash")


def find_duplicate_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    materialize: Materializer,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Return the rows with a duplicate key, each with its group's `aggregates`.

    Unlike a window, this never shuffles a whole group to one task: it aggregates, then joins back with
    hot keys salted. `having` replaces the default group filter, `count(*) > 1`. `df` is read twice.
    """
    group_filter = F.count("*") > 1 if having is None else having
    groups = df.groupBy(*key_columns).agg(
        F.count("*").alias("count"), group_filter.alias("wanted"), *aggregates
    )
    groups = materialize(groups.where("wanted").drop("wanted"))
    return salted_join(
        df,
        key_columns,
        hint_shuffle_hash(groups.drop("count")),
        how="inner",
        sizes=groups,
    )


def hash_bucket(num_buckets: Column | int, *key_columns: Column | str) -> Column:
    """Hash the key into one of `num_buckets` buckets. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts or id lists, each at most `MAX_SLICE_BYTES` unless a single value is larger."""
    if pa.types.is_list(texts.type):
        return slice_by_size(
            texts.value_lengths().fill_null(0).to_numpy(), MAX_SLICE_BYTES // 4
        )
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), MAX_SLICE_BYTES
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and set a small Arrow batch size unless one is already configured."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_CONF, str(2 * MAX_SLICE_BYTES - MAX_SLICE_BYTES // 8)
        )


def with_arrow_column(
    df: DataFrame,
    name: str,
    source: Column,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> DataFrame:
    """Add or replace column `name` by applying `func` to each of the `text_slices` of `source`."""
    prepare_workers(df.sparkSession)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _release_memory_per_batch(batches):
            yield from (func(values[chunk]) for chunk in text_slices(values))

    # Mark the UDF nondeterministic so Catalyst doesn't evaluate it again for a filter on the column.
    return df.withColumn(
        name, F.arrow_udf(apply_in_slices, data_type).asNondeterministic()(source)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields sequences of columns in `schema` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(_release_memory_per_batch(batches))
        )

    return df.mapInArrow(map_batches, schema)


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` with a function that returns a sequence of columns. The caller must bound group sizes."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    groups = repartition_for_compute(df, key_columns).groupBy(*key_columns)
    return groups.applyInArrow(
        lambda group: pa.Table.from_batches(
            [_to_record_batch(func(group), arrow_schema)]
        ),
        schema,
    )


def repartition_for_compute(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Repartition by key with an explicit count, so AQE doesn't coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_columns
    )


def _release_memory_per_batch(batches: Iterator[T]) -> Iterator[T]:
    """Release unused Arrow memory after each batch. Reused workers would otherwise hold it through later stages."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
