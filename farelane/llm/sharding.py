"""Size-balanced sharding using a fixed set of virtual slots.

Each record's key hashes permanently to one of a few thousand slots. A small versioned map assigns
slots to shards. Rebalancing updates the map, so only records in reassigned slots have to move.
Records are processed with SQL expressions only; the driver collects one total per slot.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.frames import hash_bucket
from farelane.storage import files
from farelane.storage.versions import VersionLog

VIRTUAL_SLOTS = 4096

# Row numbers within a shard are computed in stripes of about this many records, each in a separate task.
STRIPE_ROWS = 50_000
_MIN_STRIPES = 256


@dataclass(frozen=True)
class ShardInput:
    """A DataFrame to shard, with expressions for each row's key, size and identity.

    Rows with the same `key` share a slot and therefore a shard; null is treated as a regular key. A null
    `size` counts as 0. `identity` orders the rows within a shard and salts skewed keys.
    Duplicate rows and rows with a null identity are preserved.
    """

    rows: DataFrame
    key: Column
    size: Column
    identity: Column


@dataclass(frozen=True)
class ShardMap:
    """A mapping from virtual slots to shards.

    `spread_keys` holds the hashes of skewed keys that each exceed the target shard size. Their rows are
    salted across all slots, since no mapping could balance them otherwise.
    """

    shards: int
    shard_of_slot: list[int]
    spread_keys: list[int]

    @classmethod
    def plan(
        cls, records: ShardInput, shards: int, num_slots: int = VIRTUAL_SLOTS
    ) -> ShardMap:
        """Build a map in which shard sizes differ by at most the size of the largest slot."""
        return cls(
            shards, [slot % max(shards, 1) for slot in range(num_slots)], []
        ).rebalanced(records)

    def rebalanced(
        self, records: ShardInput, shards: int | None = None, tolerance: float = 0.0
    ) -> ShardMap:
        """Return a copy of this map rebalanced for the given records or a new shard count.

        Slots move only while the largest and smallest shards differ by more than `tolerance`
        times the mean shard size, so an already balanced map is unchanged.
        """
        shards = self.shards if shards is None else shards
        num_slots = len(self.shard_of_slot)
        if not 1 <= shards <= num_slots:
            raise ValueError(
                f"The number of shards must be between 1 and the number of slots, {num_slots}."
            )
        skewed_keys = self.spread_keys
        slot_sizes = _slot_bytes(records, num_slots, skewed_keys)
        target_size = sum(slot_sizes) / shards
        if max(slot_sizes) > target_size:
            skewed_keys = sorted(
                {*skewed_keys, *_find_skewed_keys(records, target_size)}
            )
            slot_sizes = _slot_bytes(records, num_slots, skewed_keys)
        return ShardMap(
            shards,
            _rebalance_slots(
                self.shard_of_slot, slot_sizes, shards, tolerance * target_size
            ),
            skewed_keys,
        )

    def assign(self, records: ShardInput) -> DataFrame:
        """Add or replace the `virtual_slot` and `shard` columns without a shuffle."""
        return records.rows.withColumns(self._place(records))

    def arrange(self, records: ShardInput) -> DataFrame:
        """Like `assign`, but also add `position`: a contiguous, zero-based row number per shard, in pseudorandom order."""
        num_stripes = max(
            _MIN_STRIPES, math.ceil(records.rows.count() / self.shards / STRIPE_ROWS)
        )
        assigned_df = records.rows.select(
            F.struct("*").alias("row"),
            *[column.alias(name) for name, column in self._place(records).items()],
            hash_bucket(num_stripes, records.identity, records.key).alias("stripe"),
            F.struct(records.identity.alias("identity"), F.xxhash64(records.key)).alias(
                "order"
            ),
        )
        shard_window = Window.partitionBy("shard").orderBy("stripe")
        counts_df = assigned_df.groupBy("shard", "stripe").count()
        offsets_df = counts_df.select(
            "shard",
            "stripe",
            (F.sum("count").over(shard_window) - F.col("count")).alias("start"),
        )
        position_in_stripe = (
            F.row_number().over(Window.partitionBy("shard", "stripe").orderBy("order"))
            - 1
        )
        numbered_df = assigned_df.withColumn("within", position_in_stripe).join(
            offsets_df, ["shard", "stripe"]
        )
        row = (
            F.col("row")
            .withField("virtual_slot", F.col("virtual_slot"))
            .withField("shard", F.col("shard"))
        )
        return numbered_df.select(
            row.withField("position", F.col("start") + F.col("within")).alias("row")
        ).select("row.*")

    def moves_to(self, new_map: ShardMap, records: ShardInput) -> DataFrame:
        """Return the rows that `new_map` assigns to a different shard, with `from_shard` and `to_shard` columns."""
        shard_cols = {
            "from_shard": self._place(records)["shard"],
            "to_shard": new_map._place(records)["shard"],
        }
        return records.rows.withColumns(shard_cols).filter(
            F.col("from_shard") != F.col("to_shard")
        )

    def save(self, spark: SparkSession, path: str) -> int:
        """Commit the map as the next version under `path` and return its one-based version number."""
        version_log = VersionLog(spark, path)
        version_log.commit(
            lambda version_dir: files.write_json(
                spark, f"{version_dir}/map.json", asdict(self)
            )
        )
        return len(version_log.committed)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> ShardMap:
        """Load a saved map, defaulting to the latest version."""
        committed = VersionLog(spark, path).committed
        version = len(committed) if version is None else version
        if not 1 <= version <= len(committed):
            raise FileNotFoundError(f"{path} has no version {version} of a shard map.")
        return cls(
            **files.read_json(spark, f"{committed[version - 1].folder}/map.json")
        )

    def _place(self, records: ShardInput) -> dict[str, Column]:
        slot = _assign_slot(records, len(self.shard_of_slot), self.spread_keys)
        return {
            "virtual_slot": slot,
            "shard": F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>")[
                slot
            ],
        }


def _assign_slot(
    records: ShardInput, num_slots: int, skewed_keys: Sequence[int]
) -> Column:
    key_hash = F.xxhash64(records.key)
    return hash_bucket(
        num_slots, key_hash, F.when(key_hash.isin(*skewed_keys), records.identity)
    ).cast("int")


def _slot_bytes(
    records: ShardInput, num_slots: int, skewed_keys: Sequence[int]
) -> list[int]:
    totals = dict(
        records.rows.groupBy(_assign_slot(records, num_slots, skewed_keys))
        .agg(F.sum(records.size))
        .collect()
    )
    return [totals.get(slot) or 0 for slot in range(num_slots)]


def _find_skewed_keys(records: ShardInput, target_size: float) -> list[int]:
    """Collect the hashes of keys whose total size exceeds `target_size`. There are fewer such keys than shards."""
    totals_df = records.rows.groupBy(F.xxhash64(records.key).alias("key")).agg(
        F.sum(records.size).alias("bytes")
    )
    return [row.key for row in totals_df.filter(F.col("bytes") > target_size).collect()]


def _rebalance_slots(
    shard_of_slot: Sequence[int], slot_sizes: Sequence[int], shards: int, max_gap: float
) -> list[int]:
    """Greedily move slots from the largest shard to the smallest while doing so reduces the gap between them."""
    slots_by_shard = [set() for _ in range(shards)]
    loads = [0] * shards
    for slot, shard in enumerate(shard_of_slot):
        target_shard = shard if shard < shards else loads.index(min(loads))
        slots_by_shard[target_shard].add(slot)
        loads[target_shard] += slot_sizes[slot]
    while (gap := max(loads) - min(loads)) > max_gap:
        largest_shard, smallest_shard = loads.index(max(loads)), loads.index(min(loads))
        new_gap, slot = min(
            (abs(gap - 2 * slot_sizes[slot]), slot)
            for slot in slots_by_shard[largest_shard]
        )
        if new_gap >= gap:
            break
        slots_by_shard[largest_shard].remove(slot)
        slots_by_shard[smallest_shard].add(slot)
        loads[largest_shard] -= slot_sizes[slot]
        loads[smallest_shard] += slot_sizes[slot]
    assignments = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [assignments[slot] for slot in range(len(slot_sizes))]
