"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

In a single tree over the whole corpus, the upper nodes would have every bit set and prune nothing.
The corpus is therefore split into blocks such that any two similar documents share a block, and
each task builds and traverses a `SignatureTree` over its blocks:

1. Order shingles rarest first. Two similar sets must have overlapping prefixes in that order
   (prefix filtering), so a document with no shared prefix shingles is pruned here.
2. Assign each shared prefix shingle to the block of the smallest document id containing it. A group
   of duplicates is then compared in a few blocks instead of once per shingle.
3. Split blocks too large for one task into parts. Each part is self-joined and then joined with the
   others, unless all their documents are already known to be in one connected component.

No sampling or caps are applied. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    change_mask,
    hash_spans,
    mix64,
    lengths_to_offsets,
)
from farelane.llm.components import components
from farelane.llm.frames import (
    attach,
    hash_bucket,
    hint_shuffle_hash,
    find_duplicate_groups,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    text_slices,
)
from farelane.llm.signature_tree import SignatureTree
from farelane.operators.lookup import salted_join
from farelane.session import (
    Materializer,
    materialize_as_parquet,
    ensure_parallelism,
    working_tables,
)

# Target part size; each tree covers one or two parts. A document's weight is its shingle count plus a fixed overhead.
SHINGLES_PER_PART = 400_000
_DOCUMENT_OVERHEAD = 100

_COUNTER_ROWS, _COUNTER_COLUMNS = 256, 4096
_COUNTER_SCHEMA = "row int, counts binary"


def find_similar_groups(
    documents: DataFrame, shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each document in `documents(doc_id, text)`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of `shingle_words` words; a shorter document forms a single shingle. Two documents are
    linked if their Jaccard similarity is at least `threshold_percent`, and `component_id` is the
    smallest id in the connected component. Null or blank texts have no shingles and are never linked.

    Rows with a null id are dropped, and duplicate ids resolve to the row with the greatest text.
    Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold_percent <= 100:
        raise ValueError(
            "A shingle takes at least one word, and the similarity 1 to 100 percent."
        )
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string")
    )
    with working_tables(documents.sparkSession) as materialize:
        groups = _similarity_join(
            ensure_parallelism(deduplicate_by_id(texts, "id", "text")),
            _JaccardSimilarity(shingle_words, threshold_percent),
            materialize,
        )
        return materialize_as_parquet(
            groups.toDF("doc_id", "n_shingles", "component_id")
        )


def drop_similar_documents(
    documents: DataFrame, shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_similar_groups`, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicates = find_similar_groups(
        documents, shingle_words, threshold_percent
    ).filter(F.col("doc_id") != F.col("component_id"))
    return documents.join(
        hint_shuffle_hash(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _similarity_join(
    texts: DataFrame, similarity: _JaccardSimilarity, materialize: Materializer
) -> DataFrame:
    extract_prefixes = partial(
        similarity.first_shingles, _estimate_frequency_ranks(texts, similarity)
    )
    prefixes = materialize(
        map_partitions(
            texts,
            extract_prefixes,
            "id bigint, size bigint, needed bigint, tokens array<bigint>",
        )
    )
    members = materialize(
        texts.join(hint_shuffle_hash(_find_block_members(prefixes, materialize)), "id")
    )
    members = members.select("id", "weight", "text", F.inline("blocks"))
    total_weight, max_parts = members.agg(F.sum("weight"), F.max("parts")).first()

    def find_links(tiles: DataFrame) -> DataFrame:
        projected_df = tiles.select("tile", "block", "id", "label", "text")
        return map_groups(
            projected_df, ["tile"], similarity.links, "id bigint, other bigint"
        )

    groups = components(
        find_links(
            _assign_local_tiles(
                members, math.ceil((total_weight or 1) / SHINGLES_PER_PART)
            )
        ),
        materialize,
    )
    if (max_parts or 1) > 1:
        large_block_members = members.filter(F.col("parts") > 1)
        tiles = _assign_cross_tiles(
            _with_component_labels(large_block_members.drop("text"), groups),
            materialize,
        ).join(large_block_members, ["id", "block"])
        cross_links = materialize(
            find_links(tiles.withColumn("tile", F.explode("tiles")))
        )
        if not cross_links.isEmpty():
            groups = components(cross_links.union(groups), materialize)
    return _with_component_labels(prefixes, groups).select("id", "size", "label")


def _with_component_labels(df: DataFrame, groups: DataFrame) -> DataFrame:
    return (
        attach(df, "id", groups)
        .withColumn("label", F.coalesce("component", "id"))
        .drop("component")
    )


def _estimate_frequency_ranks(
    texts: DataFrame, similarity: _JaccardSimilarity
) -> np.ndarray:
    """Count shingles in about a million hash buckets and rank each by its excess over the median (0 within noise).

    Any shingle order produces the same links. Ordering by frequency keeps boilerplate from forming blocks.
    """
    partial_counts = map_partitions(
        texts.select("text"), similarity.count_shingles, _COUNTER_SCHEMA
    )
    total_counts = map_partitions(
        partial_counts.repartition("row"),
        lambda batches: [_counters_to_rows(_sum_counters(batches))],
        _COUNTER_SCHEMA,
    )
    counters = _sum_counters(total_counts.toArrow().to_batches()).ravel()
    median = np.median(counters)
    return np.log2(
        np.maximum((counters - median) / (2 * math.sqrt(median) + 2), 1)
    ).astype(np.uint8)


def _sum_counters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    counters = np.zeros((_COUNTER_ROWS, _COUNTER_COLUMNS), np.int64)
    for batch in batches:
        for row, counts in zip(batch["row"].to_pylist(), batch["counts"], strict=True):
            counters[row] += np.frombuffer(counts.as_buffer(), np.int64)
    return counters


def _counters_to_rows(counters: np.ndarray) -> list:
    rows = np.flatnonzero(counters.any(axis=1))
    return [rows, [counters[row].tobytes() for row in rows]]


def _find_block_members(prefixes: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `(id, weight, blocks)` for the candidate documents. Each block includes its part count."""
    postings = prefixes.select("id", F.explode("tokens").alias("token"))
    shared_postings = find_duplicate_groups(
        postings, ["token"], materialize, F.count("*").alias("holders")
    )
    shared_tokens = shared_postings.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("shared")
    )

    # A similar document shares `needed` of these shingles, so the `needed - 1` most frequent can safely be dropped.
    # This keeps a document out of the blocks of documents that only quote it.
    num_to_keep = F.size("shared") - F.col("needed").cast("int") + 1
    weight = F.col("size") + _DOCUMENT_OVERHEAD
    candidates = shared_tokens.join(
        hint_shuffle_hash(prefixes.drop("tokens")), "id"
    ).filter(num_to_keep > 0)
    candidates = materialize(
        candidates.select(
            "id",
            weight.alias("weight"),
            F.slice("shared.token", 1, num_to_keep).alias("tokens"),
        )
    )

    postings = candidates.select("id", "weight", F.explode("tokens").alias("token"))
    members = materialize(
        find_duplicate_groups(
            postings, ["token"], materialize, F.min("id").alias("block")
        )
        .drop("token")
        .distinct()
    )
    members = find_duplicate_groups(
        members, ["block"], materialize, _part_count(F.sum("weight")).alias("parts")
    )
    return members.groupBy("id", "weight").agg(
        F.collect_list(F.struct("block", "parts")).alias("blocks")
    )


def _part_count(weight: Column) -> Column:
    return F.ceil(weight / SHINGLES_PER_PART)


def _assign_local_tiles(members: DataFrame, num_tiles: int) -> DataFrame:
    """Hash small blocks into shared tiles. Parts of a large block overlap in a ring to connect duplicates across parts."""
    num_parts = F.col("parts")
    part_id = hash_bucket(F.col("parts"), "id", "block")
    ring_offsets = F.sequence(
        F.lit(0), (hash_bucket(8, "block", "id") == 0).cast("int")
    )
    ring_tiles = F.transform(
        ring_offsets, lambda offset: F.xxhash64("block", (part_id + offset) % num_parts)
    )
    tile = F.explode(
        F.when(num_parts > 1, ring_tiles).otherwise(
            F.array(hash_bucket(num_tiles, "block"))
        )
    )
    return members.select(
        tile.alias("tile"), "block", "id", F.col("id").alias("label"), "text"
    )


def _assign_cross_tiles(members: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `(id, block, label, tiles)`. Any two block members share a tile, unless both are in its largest component."""
    members = materialize(members)
    component_weights = members.groupBy("block", "label").agg(
        F.sum("weight").alias("weight")
    )
    blocks = component_weights.groupBy("block").agg(
        F.max(F.struct("weight", "label"))["label"].alias("core"),
        _part_count(F.max("weight")).alias("core_parts"),
        _part_count(F.sum("weight") - F.max("weight")).alias("loose_parts"),
    )
    is_core = F.col("label") == F.col("core")
    core_parts = F.col("core_parts")
    non_core_parts = F.col("loose_parts")
    part_id = F.when(is_core, non_core_parts + hash_bucket(core_parts, "id")).otherwise(
        hash_bucket(non_core_parts, "id")
    )
    paired_parts = F.sequence(
        F.lit(0),
        F.when(is_core, non_core_parts).otherwise(non_core_parts + core_parts) - 1,
    )
    tiles = F.transform(
        paired_parts,
        lambda other: F.xxhash64(
            "block", F.least(part_id, other), F.greatest(part_id, other)
        ),
    )
    unresolved_members = salted_join(
        members, ["block"], blocks.filter(non_core_parts > 0), how="inner"
    )
    return unresolved_members.select("id", "block", "label", tiles.alias("tiles"))


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Executor-side shingling, prefix extraction and matching."""

    words: int
    percent: int

    def count_shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counters = np.zeros(_COUNTER_ROWS * _COUNTER_COLUMNS, np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in text_slices(batch["text"])
        ):
            np.add.at(
                counters,
                np.concatenate(self._sets(texts)).view(np.int64) % len(counters),
                1,
            )
        yield _counters_to_rows(counters.reshape(_COUNTER_ROWS, _COUNTER_COLUMNS))

    def first_shingles(
        self, frequency_ranks: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[list]:
        """Yield each document's id, shingle count, required prefix overlap and prefix shingles.

        A similar set lacks at most `size - min_overlap` of the shingles. Extending the prefix by 5% of the
        size requires 5% of the overlap to be in the prefix, more than a common phrase or two can supply.
        """
        for batch in (
            full_batch[chunk]
            for full_batch in batches
            for chunk in text_slices(full_batch["text"])
        ):
            shingle_sets = [
                tokens.view(np.int64) for tokens in self._sets(batch["text"])
            ]
            sizes = np.array([len(tokens) for tokens in shingle_sets])
            min_overlaps = -(-sizes * self.percent // 100)
            prefixes = [
                tokens[
                    np.argsort(
                        frequency_ranks[tokens % len(frequency_ranks)], kind="stable"
                    )[:prefix_length]
                ]
                for tokens, prefix_length in zip(
                    shingle_sets, sizes - min_overlaps + 1 + sizes // 20, strict=True
                )
            ]
            prefix_array = pa.LargeListArray.from_arrays(
                lengths_to_offsets(list(map(len, prefixes))), np.concatenate(prefixes)
            )
            yield [batch["id"], sizes, 1 + min_overlaps // 20, prefix_array]

    def links(self, tile: pa.Table) -> list:
        """Return links from labels to smaller labels, sufficient to connect all similar documents in a tile."""
        texts = tile["text"].combine_chunks()
        shingle_sets = [
            tokens
            for chunk in text_slices(texts)
            for tokens in self._sets(texts[chunk])
        ]
        blocks = tile["block"].to_numpy()
        initial_labels = tile["label"].to_numpy()
        order = np.lexsort((initial_labels, list(map(len, shingle_sets)), blocks))
        initial_labels = initial_labels[order]
        labels = SignatureTree(
            [shingle_sets[i] for i in order], blocks[order]
        ).components(self.percent, initial_labels)
        return [
            initial_labels[initial_labels != labels],
            labels[initial_labels != labels],
        ]

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        data, offsets = strings_to_buffers(
            pc.binary_replace_slice(pc.ascii_lower(texts.fill_null("")), 0, 0, " ")
        )
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, stops = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        word_hashes = hash_spans(data, starts, stops - starts)
        shingles = _shingle_hashes(word_hashes, self.words)
        shingle_sets = []
        for start, stop in pairwise(np.searchsorted(starts, offsets).tolist()):
            if stop - start >= self.words:
                tokens = np.sort(shingles[start : stop - self.words + 1])
                shingle_sets.append(tokens[change_mask(tokens)])
            else:
                shingle_sets.append(
                    _shingle_hashes(word_hashes[start:stop], max(stop - start, 1))
                )
        return shingle_sets


def _shingle_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive word hashes."""
    combined = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined *= GOLDEN_RATIO_64
        combined += word_hashes[offset : offset + len(combined)]
    return mix64(combined)
