"""Helpers for loading, validating and normalizing embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.arrays import lengths_to_offsets
from farelane.llm.frames import deduplicate_by_id


def to_keyed_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert `embeddings(vec_id, embedding)` to double-precision `(id, vector)` rows, deduplicated by id."""
    vector = F.col("embedding").cast("array<double>").alias("vector")
    return deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("bigint").alias("id"), vector),
        "id",
        "vector",
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep non-null, non-zero vectors whose values are all finite, and add a `dimensions` column."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return vectors.filter(is_finite & is_nonzero).withColumn(
        "dimensions", F.size("vector")
    )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(values: np.ndarray, lengths) -> pa.Array:
    """Split `values` into an Arrow array of consecutive lists with the given lengths."""
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values.ravel())


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit length, rescaling first so that squaring cannot overflow or underflow."""
    scaled = vectors / power_of_two_near(np.abs(vectors).max(axis=1, keepdims=True))
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def power_of_two_near(magnitudes):
    """Round each magnitude down to a power of two, which can be used as a divisor without rounding error."""
    return np.ldexp(1.0, np.frexp(magnitudes)[1] - 1)
