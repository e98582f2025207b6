from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelane.llm import queries
from farelane.llm.sharding import ShardInput, ShardMap
from farelane.session import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_column_by_key
from tests.support import get_physical_plan


def make_records(spark, rows) -> ShardInput:
    df = create_local_dataframe(spark, rows, "id bigint, key string, size bigint")
    conflicting_columns_df = df.withColumns({"shard": F.lit("old"), "row": F.lit(7)})
    return ShardInput(conflicting_columns_df, F.col("key"), F.col("size"), F.col("id"))


def sum_shard_sizes(sharded_rows: list) -> Counter:
    totals = Counter()
    for row in sharded_rows:
        totals[row.shard] += row.size or 0
    return totals


def assert_contiguous_positions(shard_positions: list[tuple[int, int]]) -> None:
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, pos) for shard in sorted(row_counts) for pos in range(row_counts[shard])
    ]


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(11)
    return make_records(
        spark,
        [
            (i, str(rng.randrange(4_000)), int(rng.lognormvariate(5, 1)))
            for i in range(5_000)
        ],
    )


@pytest.fixture(scope="module")
def shard_map(records):
    return ShardMap.plan(records, 8)


def test_shards_are_balanced_and_colocate_equal_keys(records, shard_map):
    sharded_rows = shard_map.arrange(records).collect()
    shards_by_key = defaultdict(set)
    for row in sharded_rows:
        shards_by_key[row.key].add(row.shard)
        assert row.shard == shard_map.shard_of_slot[row.virtual_slot] and row.row == 7
    assert sorted(row.id for row in sharded_rows) == list(range(5_000))
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    assert max(sum_shard_sizes(sharded_rows).values()) < 1.001 * min(
        sum_shard_sizes(sharded_rows).values()
    )
    assert_contiguous_positions([(row.shard, row.position) for row in sharded_rows])


def test_splits_hot_key_and_preserves_null_and_duplicate_rows(spark):
    rows = [(i, None if i % 3 == 0 else str(i), 10) for i in range(3_000)] + [
        (None, "x", None)
    ] * 2
    records = make_records(spark, rows)
    sharded_rows = ShardMap.plan(records, 8).arrange(records).collect()
    assert len(sharded_rows) == len(rows)
    assert (
        max(sum_shard_sizes(sharded_rows).values())
        - min(sum_shard_sizes(sharded_rows).values())
        <= 10
    )
    assert_contiguous_positions([(row.shard, row.position) for row in sharded_rows])


@pytest.mark.parametrize("shards", [9, 7])
def test_resharding_has_near_minimal_data_movement(records, shard_map, shards):
    resized_map = shard_map.rebalanced(records, shards, tolerance=0.02)
    totals = sum_shard_sizes(resized_map.assign(records).collect())
    assert len(totals) == shards and max(totals.values()) < 1.03 * min(totals.values())
    moved_size = shard_map.moves_to(resized_map, records).agg(F.sum("size")).first()[0]
    assert moved_size < 1.25 * totals.total() / max(shards, 8)


def test_rebalancing_is_noop_within_tolerance(records, shard_map):
    assert shard_map.rebalanced(records, tolerance=0.02) == shard_map


def test_every_version_can_be_loaded(spark, shard_map, output):
    second_map = ShardMap(2, [0, 1], [-(2**63)])
    assert [shard_map.save(spark, output), second_map.save(spark, output)] == [1, 2]
    assert [ShardMap.load(spark, output, 1), ShardMap.load(spark, output)] == [
        shard_map,
        second_map,
    ]
    with pytest.raises(FileNotFoundError):
        ShardMap.load(spark, output, 3)


def test_empty_input(spark):
    records = make_records(spark, [])
    assert ShardMap.plan(records, 8).arrange(records).isEmpty()


def test_query_computes_edge_case_text_sizes_without_python_udfs(
    spark, small_dir, tmp_path
):
    texts = read_column_by_key(small_dir, "documents", "doc_id", "text") | dict(
        enumerate(EDGE_CASE_TEXTS, start=1_000)
    )
    make_documents_df(spark, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sharded_df = queries.document_shards(spark, str(tmp_path))
    sharded_rows = sharded_df.collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)
    assert max(sum_shard_sizes(sharded_rows).values()) < 1.02 * min(
        sum_shard_sizes(sharded_rows).values()
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in sharded_rows])
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "ExistingRDD", "SinglePartition")
    )
