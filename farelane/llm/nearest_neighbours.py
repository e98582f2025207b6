"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Each query runs against every shard, and the per-shard results are merged into a global top k.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.arrays import lengths_to_offsets, concat_ranges
from farelane.llm.frames import (
    hash_bucket,
    repartition_for_compute,
    map_groups,
    prepare_workers,
)
from farelane.llm.pruned_graph import NO_NODE, GraphParams, PrunedGraph
from farelane.llm.vectors import (
    to_keyed_vectors,
    to_list_array,
    to_matrix,
    power_of_two_near,
    filter_valid_vectors,
)

# Approximate number of queries each task runs against one shard.
BLOCK_QUERIES = 8192

_NODE_SCHEMA = (
    "dimensions int, shard bigint, node int, ids array<bigint>, "
    "vector array<double>, edges array<int>, is_entry boolean"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """A sharded graph index with one row per node. Identical vectors within a shard share a node."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str,
        shard_vectors: int = 8192,
        graph_params: GraphParams = GraphParams(),
    ) -> VectorIndex:
        """Build an index over `embeddings(vec_id, embedding)` and write it to the new directory `path`.

        Null vectors, zero vectors, vectors with null or non-finite elements, and rows with a null id
        are skipped. For duplicate ids, the row with the greatest vector is kept. Only vectors of the
        same dimension are compared. Other columns are ignored.
        """
        vectors = filter_valid_vectors(to_keyed_vectors(embeddings))
        num_shards = max(1, math.ceil(embeddings.count() / shard_vectors))
        sharded = vectors.withColumn("shard", hash_bucket(num_shards, "id"))
        map_groups(
            sharded,
            ["dimensions", "shard"],
            partial(_build_shard, graph_params),
            _NODE_SCHEMA,
        ).write.parquet(path)
        return cls.load(embeddings.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        return cls(spark.read.schema(_NODE_SCHEMA).parquet(path))

    def search(self, queries: DataFrame, k: int = 10, beam: int = 192) -> DataFrame:
        """Return `query_id`, one-based `rank`, `vec_id` and `score` for the `k` nearest vectors found per query.

        `queries` follows the same input rules as `build`. The vector with the query's own id is excluded.
        `score` is the exact distance in double precision, and ties are broken by ascending id.
        """
        return self._nearest(queries, k, max(beam, k + 1))

    def recall(self, queries: DataFrame, k: int = 10, beam: int = 192) -> float:
        """Return the recall@k of `search` against a blockwise brute-force search, or 1 if there are no true neighbours."""
        exact = self._nearest(queries, k, None).drop("rank")
        approximate = self.search(queries, k, beam)
        pairs = exact.join(approximate, ["query_id", "vec_id"], "left")
        return pairs.agg(
            F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _nearest(self, queries: DataFrame, k: int, beam: int | None) -> DataFrame:
        prepare_workers(queries.sparkSession)
        num_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
        last_shard = self.nodes.agg(F.max("shard")).first()[0] or 0
        query_vectors = filter_valid_vectors(to_keyed_vectors(queries)).withColumn(
            "block", hash_bucket(num_blocks, "id")
        )
        query_vectors = query_vectors.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard).cast("bigint")))
        )
        nodes = self.nodes.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("bigint"))),
        )

        group_keys = ["dimensions", "shard", "block"]
        cogrouped = (
            repartition_for_compute(query_vectors, group_keys)
            .groupBy(*group_keys)
            .cogroup(repartition_for_compute(nodes, group_keys).groupBy(*group_keys))
        )
        candidates = cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, beam),
            "query_id bigint, vec_id bigint, score double",
        )
        # Spark applies the per-query top-k limit both before and after this shuffle.
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _build_shard(graph_params: GraphParams, shard: pa.Table) -> list:
    points, node_indices, id_counts = np.unique(
        to_matrix(shard["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    ids = shard["id"].to_numpy()
    graph = PrunedGraph.build(points / _scale_factor(points), graph_params)
    node_ids = np.arange(len(points))
    return [
        np.full(len(points), points.shape[1]),
        np.full(len(points), shard["shard"][0].as_py()),
        node_ids,
        to_list_array(ids[np.lexsort((ids, node_indices))], id_counts),
        to_list_array(points, np.full(len(points), points.shape[1])),
        to_list_array(graph.edges, np.full(len(points), graph_params.degree)),
        np.isin(node_ids, graph.entries),
    ]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, beam: int | None
) -> pa.Table:
    """Return a shard's `k` nearest ids for each query in a block. Uses brute force if `beam` is None."""
    if not len(block) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by("node")
    points = to_matrix(shard["vector"])
    id_lists = shard["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    scale = _scale_factor(points)
    id_offsets = lengths_to_offsets(id_counts)
    graph = PrunedGraph(
        points / scale,
        to_matrix(shard["edges"]),
        np.flatnonzero(shard["is_entry"].to_numpy()),
    )

    results = []
    for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        queries = to_matrix(batch["vector"])
        candidate_nodes = (
            graph.search(queries / scale, beam)[0]
            if beam
            else [np.arange(len(points))] * len(batch)
        )
        for query_id, query, nodes in zip(
            batch["id"].to_pylist(), queries, candidate_nodes, strict=True
        ):
            nodes = nodes[nodes != NO_NODE]
            capped_counts = np.minimum(id_counts[nodes], k + 1)
            candidate_ids = ids[concat_ranges(id_offsets[nodes], capped_counts)]
            scores = np.repeat(_l2_norms(points[nodes] - query), capped_counts)
            ranked = np.lexsort((candidate_ids, scores))
            ranked = ranked[candidate_ids[ranked] != query_id][:k]
            results.append(
                (np.full(len(ranked), query_id), candidate_ids[ranked], scores[ranked])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=_RESULT_SCHEMA,
    )


def _scale_factor(points: np.ndarray) -> float:
    return power_of_two_near(np.abs(points).max())


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, summing the squares left to right so results are reproducible across platforms."""
    scales = power_of_two_near(np.abs(vectors).max(axis=1))
    return (
        np.sqrt(np.cumsum(np.square(vectors / scales[:, None]), axis=1)[:, -1]) * scales
    )
