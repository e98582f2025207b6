"""Near-duplicate detection for embeddings by cosine similarity, using a robust-pruned flat graph.

1. Deduplicate identical vectors. Assign each to the shards of its nearest few centroids, so that two
   similar vectors almost always share a shard.
2. Build a `PrunedGraph` per shard, then merge each vector's edges across its shards.
3. Run a beam search for each vector from the medoids of its shards. The beam is widened while at least
   half of it is within range, so there is no cap on the number of neighbours.
4. Verify candidate pairs in double precision. A pair is counted only in the first shard containing both
   vectors, and tasks emit counts and one link per vector instead of the pairs.
5. Audit recall by comparing a sample against all vectors. If recall is too low, retry with more
   overlap and wider beams.

A cluster too large for one task is split into parts, and each part is searched against every other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.components import components, local_components
from farelane.llm.frames import (
    attach,
    hash_bucket,
    find_duplicate_groups,
    map_groups,
    map_partitions,
)
from farelane.llm.pruned_graph import NO_NODE, GraphParams, PrunedGraph, compact_rows
from farelane.llm.vectors import (
    l2_normalize,
    to_keyed_vectors,
    to_list_array,
    to_matrix,
    power_of_two_near,
    filter_valid_vectors,
)
from farelane.operators.lookup import salted_join
from farelane.session import Materializer, materialize_as_parquet, working_tables

_ATTEMPTS = 4
_KMEANS_ITERATIONS = 5
_DOT_PRODUCT_BATCH_SIZE = 2_000_000
_SAMPLES_PER_CENTROID = 32
_MAX_SAMPLE_ELEMENTS = 8_000_000


@dataclass(frozen=True)
class DedupSettings:
    """Search settings. Centroids are fitted on at most `centre_sample` vectors; recall is audited on `audit_sample`."""

    threshold: float = 0.95
    min_recall: float = 0.95
    shard_vectors: int = 2048
    overlap: int = 3
    beam: int = 24
    shape: GraphParams = GraphParams(degree=16, proposals=32)
    centre_sample: int = 100_000
    audit_sample: int = 1_000


class NearDuplicates(NamedTuple):
    """The result table `groups(vec_id, n_links, component_id, kept)` and the mean recall per audited vector."""

    groups: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame, settings: DedupSettings = DedupSettings()
) -> NearDuplicates:
    """Link vectors in `embeddings(vec_id, embedding)` whose cosine similarity is at least the threshold.

    Returns each vector's link count, the smallest id in its connected component, and whether that id
    is its own. Null vectors, zero vectors and vectors with null or non-finite elements are never
    linked, nor are vectors of different dimensions. Rows with a null id are dropped, and duplicate
    ids resolve to the row with the greatest vector. Other columns are ignored.

    Raises `RuntimeError` if the audited recall stays below `min_recall`.
    """
    vectors = to_keyed_vectors(embeddings)
    with working_tables(embeddings.sparkSession) as materialize:
        by_vector = filter_valid_vectors(vectors).groupBy("dimensions", "vector")
        points = materialize(
            by_vector.agg(F.min("id").alias("id"), F.count("*").alias("count"))
        )
        matches, recall = _search_with_recall_audit(points, settings, materialize)

        link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
        results_by_vector = attach(
            attach(points, "id", link_counts),
            "id",
            components(matches.select("id", "other"), materialize),
        ).select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("count") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        results_by_id = salted_join(
            filter_valid_vectors(vectors),
            ["vector"],
            results_by_vector,
            how="inner",
            sizes=points,
        )
        component = F.coalesce("component", "id")
        groups = attach(vectors.select("id"), "id", results_by_id).select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
        return NearDuplicates(materialize_as_parquet(groups), recall)


def _search_with_recall_audit(
    points: DataFrame, settings: DedupSettings, materialize: Materializer
) -> tuple[DataFrame, float]:
    num_points, max_dimensions = points.agg(F.count("*"), F.max("dimensions")).first()
    centroid_sample_size = min(
        settings.centre_sample,
        math.ceil(_SAMPLES_PER_CENTROID * _cluster_count(num_points, settings)),
    )
    sample_size = min(
        max(centroid_sample_size, settings.audit_sample),
        _MAX_SAMPLE_ELEMENTS // (max_dimensions or 1) + 1,
    )
    downsampled = points.filter(hash_bucket(max(num_points, 1), "id") < 2 * sample_size)
    sample = downsampled.orderBy(F.hash("id"), "id").limit(sample_size).toArrow()

    count_exact_links = partial(
        _find_exact_links,
        dict(_group_by_dimensions(sample[: settings.audit_sample])),
        settings.threshold,
    )
    ground_truth = (
        map_partitions(points, count_exact_links, "id bigint, links bigint")
        .groupBy("id")
        .agg(F.sum("links").alias("due"))
    )
    ground_truth = materialize(ground_truth.filter(F.col("due") > 0))
    for _ in range(_ATTEMPTS):
        clusters_per_sample = _cluster_count(num_points, settings) / max(len(sample), 1)
        centroids_by_dim = {
            dimensions: _fit_centroids(
                unit_vectors[: settings.centre_sample],
                math.ceil(clusters_per_sample * len(unit_vectors)),
                settings.overlap,
            )
            for dimensions, (_, unit_vectors) in _group_by_dimensions(sample)
        }
        matches = materialize(_search(points, centroids_by_dim, settings, materialize))
        audit_df = attach(
            ground_truth, "id", matches.groupBy("id").agg(F.sum("links").alias("links"))
        )
        vector_recall = F.least(
            F.coalesce("links", F.lit(0)) / F.col("due"), F.lit(1.0)
        )
        recall = audit_df.agg(F.coalesce(F.avg(vector_recall), F.lit(1.0))).first()[0]
        if recall >= settings.min_recall:
            return matches, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RuntimeError(
        f"The search finds only {recall:.1%} of the audited links; use larger shards or more edges."
    )


def _cluster_count(num_vectors: int, settings: DedupSettings) -> float:
    """Return the cluster count that makes shards half full on average, leaving headroom for skew."""
    return 2 * settings.overlap * num_vectors / settings.shard_vectors


def _search(
    points: DataFrame,
    centroids_by_dim: dict[int, np.ndarray],
    settings: DedupSettings,
    materialize: Materializer,
) -> DataFrame:
    """Return `(id, links, other)`: each matched vector's link count and local component id, per tile."""
    schema = "dimensions int, vector array<double>, id bigint, count bigint, clusters array<int>"
    points = materialize(
        map_partitions(
            points,
            partial(_assign_clusters, centroids_by_dim, settings.overlap),
            schema,
        )
    )
    members = points.select(
        "dimensions", "id", "vector", F.explode("clusters").alias("cluster")
    )
    num_parts = F.ceil(F.count("*") / settings.shard_vectors).alias("parts")
    members = find_duplicate_groups(
        members, ["dimensions", "cluster"], materialize, num_parts
    ).withColumn("part", _part_id())

    schema = (
        "id bigint, cluster int, parts bigint, is_entry boolean, edges array<bigint>"
    )
    graphs = map_groups(
        members,
        ["dimensions", "cluster", "part"],
        partial(_build_shard, settings.shape),
        schema,
    )
    merged_graph = graphs.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"),
        F.collect_list(F.struct("cluster", "parts", "is_entry")).alias("shards"),
    )
    nodes = (
        points.join(merged_graph, "id").select("*", F.inline("shards")).drop("shards")
    )
    nodes = nodes.withColumn("part", _part_id()).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tiles = nodes.withColumns(
        {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
    )
    tile_key = ["dimensions", "cluster", "low", "high"]
    return map_groups(
        tiles,
        tile_key,
        partial(_search_tile, settings),
        "id bigint, links bigint, other bigint",
    )


def _part_id() -> Column:
    return hash_bucket(F.col("parts"), "id")


def _group_by_dimensions(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, tuple[pa.Table, np.ndarray]]]:
    """Yield each dimensionality with its rows and their L2-normalised vectors."""
    for dimensions in pc.unique(rows["dimensions"]).to_pylist():
        group = rows.filter(pc.equal(rows["dimensions"], dimensions))
        yield dimensions, (group, l2_normalize(to_matrix(group["vector"])))


def _batched_dot_products(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Compute pairwise dot products of two sets of vectors, batching the rows to bound memory use."""
    batch_size = max(1, _DOT_PRODUCT_BATCH_SIZE // len(columns))
    return (
        (slice(start, start + batch_size), rows[start : start + batch_size] @ columns.T)
        for start in range(0, len(rows), batch_size)
    )


def _fit_centroids(
    unit_vectors: np.ndarray, num_clusters: int, overlap: int
) -> np.ndarray:
    """Fit spherical k-means. Use a single centroid if each vector would belong to at least half of the clusters."""
    centroids = unit_vectors[: num_clusters if num_clusters > 2 * overlap else 1]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros(centroids.shape)
        for chunk, similarities in _batched_dot_products(unit_vectors, centroids):
            np.add.at(sums, similarities.argmax(axis=1), unit_vectors[chunk])
        centroids = l2_normalize(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _assign_clusters(
    centroids_by_dim: dict[int, np.ndarray],
    overlap: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for dimensions, (rows, unit_vectors) in (
        group for batch in batches for group in _group_by_dimensions(batch)
    ):
        centroids = centroids_by_dim.get(dimensions, unit_vectors[:1])
        top_k = min(overlap, len(centroids))
        nearest = [
            np.argpartition(-similarities, top_k - 1)[:, :top_k].copy()
            for _, similarities in _batched_dot_products(unit_vectors, centroids)
        ]
        yield [
            *rows.columns,
            to_list_array(np.concatenate(nearest), np.full(len(rows), top_k)),
        ]


def _find_exact_links(
    queries_by_dim: dict[int, tuple],
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    for dimensions, (rows, unit_vectors) in (
        group for batch in batches for group in _group_by_dimensions(batch)
    ):
        if dimensions in queries_by_dim:
            queries, query_vectors = queries_by_dim[dimensions]
            ids, copy_counts, query_ids = (
                rows["id"].to_numpy(),
                rows["count"].to_numpy(),
                queries["id"].to_numpy(),
            )
            # Exclude pairs within rounding error of the threshold so they don't count against recall.
            match_masks = (
                (chunk, similarities >= threshold + 1e-12)
                for chunk, similarities in _batched_dot_products(
                    unit_vectors, query_vectors
                )
            )
            yield [
                query_ids,
                sum(
                    copy_counts[chunk] @ (is_match & (ids[chunk, None] != query_ids))
                    for chunk, is_match in match_masks
                ),
            ]


def _build_shard(graph_params: GraphParams, shard: pa.Table) -> list:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    graph = PrunedGraph.build(l2_normalize(to_matrix(shard["vector"])), graph_params)
    is_edge = graph.edges != NO_NODE
    is_entry = np.isin(np.arange(len(ids)), graph.entries)
    edges = to_list_array(ids[graph.edges[is_edge]], is_edge.sum(axis=1))
    return [
        ids,
        shard["cluster"].to_numpy(),
        shard["parts"].to_numpy(),
        is_entry,
        edges,
    ]


def _search_tile(settings: DedupSettings, tile: pa.Table) -> list:
    """Search for near-duplicates within one part of a cluster, or between two parts."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    part_ids = tile["part"].to_numpy()
    vectors = to_matrix(tile["vector"])
    part_indices = [
        np.flatnonzero(part_ids == part_id)
        for part_id in {tile["low"][0].as_py(), tile["high"][0].as_py()}
    ]
    if not all(map(len, part_indices)):
        return [[], [], []]
    unit_vectors = l2_normalize(vectors)
    is_candidate = np.zeros((len(ids), len(ids)), bool)
    radius = 2 - 2 * settings.threshold + 1e-9
    for query_indices, node_indices in zip(
        part_indices, reversed(part_indices), strict=True
    ):
        graph = _build_subgraph(tile.take(node_indices), unit_vectors[node_indices])
        for rows, neighbours in _range_search(
            graph, unit_vectors[query_indices], radius, settings.beam
        ):
            is_candidate[
                np.minimum(query_indices[rows], node_indices[neighbours]),
                np.maximum(query_indices[rows], node_indices[neighbours]),
            ] = True
    np.fill_diagonal(is_candidate, False)

    clusters = to_matrix(tile["clusters"])
    for earlier_cluster in np.unique(clusters[clusters < tile["cluster"][0].as_py()]):
        member_indices = np.flatnonzero((clusters == earlier_cluster).any(axis=1))
        is_candidate[np.ix_(member_indices, member_indices)] = False

    left, right = _verify_pairs(vectors, *np.nonzero(is_candidate), settings.threshold)
    copy_counts = tile["count"].to_numpy()
    link_counts = (
        np.bincount(left, copy_counts[right], len(ids))
        + np.bincount(right, copy_counts[left], len(ids))
    ).astype(np.int64)
    return [
        column[link_counts > 0]
        for column in (ids, link_counts, ids[local_components(len(ids), left, right)])
    ]


def _build_subgraph(nodes: pa.Table, unit_vectors: np.ndarray) -> PrunedGraph:
    """Build the subgraph of the merged graph induced by `nodes`, which must be sorted by id."""
    ids = nodes["id"].to_numpy()
    adjacency_lists = nodes["edges"].combine_chunks()
    target_ids = adjacency_lists.flatten().to_numpy()
    degrees = adjacency_lists.value_lengths().to_numpy()
    target_indices = np.searchsorted(ids, target_ids).clip(max=len(ids) - 1)
    edges = np.full((len(ids), degrees.max() + 1), NO_NODE, np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = np.where(
        ids[target_indices] == target_ids, target_indices, NO_NODE
    )
    return PrunedGraph(
        unit_vectors, compact_rows(edges), np.flatnonzero(nodes["is_entry"].to_numpy())
    )


def _range_search(
    graph: PrunedGraph, queries: np.ndarray, radius: float, beam_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and node indices of pairs found within squared distance `radius`.

    Falls back to brute force once the beam is widened past a quarter of the shard: the search would
    visit every node anyway, and a matrix product is faster.
    """
    pending = np.arange(len(queries))
    max_beam_width = max(beam_width, len(graph.points) // 4)
    while len(pending) and beam_width <= max_beam_width:
        nodes, distances = graph.search(queries[pending], beam_width)
        in_range = distances <= radius
        counts = in_range.sum(axis=1)
        yield np.repeat(pending, counts), nodes[in_range]
        pending = pending[2 * counts >= beam_width]
        beam_width = 4 * beam_width
    for chunk, similarities in _batched_dot_products(queries[pending], graph.points):
        rows, nodes = np.nonzero(2 - 2 * similarities <= radius)
        yield pending[chunk][rows], nodes


def _verify_pairs(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the pairs whose cosine similarity, computed from the original vectors, is at least `threshold`."""
    vectors = vectors / power_of_two_near(np.abs(vectors).max(axis=1, keepdims=True))
    norms = np.linalg.norm(vectors, axis=1)
    is_match = np.zeros(len(left), bool)
    for start in range(0, len(left), 2048):
        a = left[start : start + 2048]
        b = right[start : start + 2048]
        is_match[start : start + 2048] = (
            np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
            >= threshold
        )
    return left[is_match], right[is_match]
