"""Cosine similarity between places, computed from their per-user stay counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.operators.lookup import Lookup
from farelane.recommender import kernels
from farelane.session import materialize

TILE_PLACES = 256

# Heavy-user threshold: a user with this many places, such as a shared account, yields too many pairs to enumerate.
WIDE_PLACES = 128
_MAX_HEAVY_USERS = 32

_BLOCK_PRODUCTS_SCHEMA = "block bigint, place string, other_place string, shared_visitors bigint, co_stays double"


def visits() -> Column:
    """Aggregate interactions into the array of (place, stays) structs that the kernels expect."""
    return F.collect_list(F.struct("place", "stays"))


def co_visits(interactions: DataFrame, catalog_size: int) -> DataFrame:
    """Compute `shared_visitors` and `co_stays` for each ordered pair of places with a shared visitor,
    including self-pairs. `co_stays` is the dot product of the two places' per-user stay counts.

    This is the Gram matrix of the user-by-place matrix, computed in blocks. The catalog is hash-partitioned
    into tiles of about `TILE_PLACES` places and each user's history is split by tile, so the tile size
    bounds every array and block. Tasks multiply thousands of users per batch and emit only the sums.
    """
    tiles = max(1, math.ceil(catalog_size / TILE_PLACES))
    if tiles == 1:
        histories = interactions.groupBy("user_code").agg(visits().alias("left"))
        blocks = histories.select(
            F.lit(0).alias("block"), "left", F.col("left").alias("right")
        )
    else:
        blocks = _build_tile_blocks(interactions, tiles)

    # Off-diagonal blocks are computed once and mirrored.
    pair = F.struct("place", "other_place")
    mirrored = F.struct(
        F.col("other_place").alias("place"), F.col("place").alias("other_place")
    )
    on_diagonal = F.col("block") % (tiles + 1) == 0
    return (
        blocks.mapInArrow(kernels.co_visit_products, _BLOCK_PRODUCTS_SCHEMA)
        .groupBy("block", "place", "other_place")
        .agg(
            F.sum("shared_visitors").alias("shared_visitors"),
            F.sum("co_stays").alias("co_stays"),
        )
        .select(
            F.inline(
                F.when(on_diagonal, F.array(pair)).otherwise(F.array(pair, mirrored))
            ),
            "shared_visitors",
            "co_stays",
        )
    )


def with_cosine_similarity(pairs: DataFrame, places: DataFrame) -> DataFrame:
    """Add cosine `similarity` to co-visit pairs, using each place's `squared_stays` as its squared L2 norm."""
    norms = Lookup.of(places.select("place", F.sqrt("squared_stays").alias("length")))
    other_norms = norms.narrow(lambda df: df.toDF("other_place", "other_length"))
    pairs_with_norms = other_norms.attach(
        norms.attach(pairs, ["place"], "inner"), ["other_place"], "inner"
    )
    cosine = F.col("co_stays") / (F.col("length") * F.col("other_length"))
    return pairs_with_norms.select(
        *pairs.columns, F.least(cosine, F.lit(1.0)).alias("similarity")
    )


def squared_stays() -> Column:
    return F.sum(F.pow("stays", 2)).alias("squared_stays")


def find_heavy_users(interactions: DataFrame, max_users: int) -> list[int]:
    """Return up to `max_users` codes of users with at least `WIDE_PLACES` places, by descending place count."""
    place_counts = (
        interactions.groupBy("user_code").count().filter(F.col("count") >= WIDE_PLACES)
    )
    return [
        row.user_code
        for row in place_counts.orderBy(F.desc("count"), "user_code").head(max_users)
    ]


def find_similar_place_pairs(
    interactions: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Return unordered place pairs with similarity of at least `threshold`, without enumerating all heavy-user pairs.

    The heavy users' contribution to a cosine is bounded by their fraction of either place's L2 norm.
    A pair can therefore qualify only if it shares a non-heavy visitor, or if that fraction reaches the
    threshold for both places. Only those candidate pairs are generated, and their similarities are exact.
    """
    interactions = materialize(interactions)
    heavy_users = find_heavy_users(interactions, _MAX_HEAVY_USERS)
    user_code = F.col("user_code")
    heavy_stays = F.array(
        *[
            F.sum(F.when(user_code == code, F.col("stays")).otherwise(0))
            for code in heavy_users
        ]
    )
    agg_exprs = squared_stays(), heavy_stays.cast("array<double>").alias("wide_stays")
    places = materialize(interactions.groupBy("place").agg(*agg_exprs))
    catalog_size = places.count()
    is_canonical = F.col("place") < F.col("other_place")

    pairs = co_visits(
        interactions.filter(~user_code.isin(heavy_users)), catalog_size
    ).filter(is_canonical)
    if heavy_users:
        candidates = places.filter(
            _dot_product("wide_stays", "wide_stays")
            >= threshold**2 * F.col("squared_stays")
        )
        heavy_visits = interactions.filter(user_code.isin(heavy_users)).join(
            candidates, "place", "left_semi"
        )
        candidate_pairs = (
            co_visits(heavy_visits, catalog_size)
            .filter(is_canonical)
            .withColumn("co_stays", F.lit(0.0))
        )
        pairs = (
            pairs.union(candidate_pairs)
            .groupBy("place", "other_place")
            .agg(F.sum("co_stays").alias("co_stays"))
        )
        vectors = Lookup.of(places.select("place", "wide_stays"))
        other_vectors = vectors.narrow(
            lambda df: df.toDF("other_place", "other_wide_stays")
        )
        pairs = other_vectors.attach(vectors.attach(pairs, ["place"]), ["other_place"])
        pairs = pairs.withColumn(
            "co_stays",
            F.col("co_stays") + _dot_product("wide_stays", "other_wide_stays"),
        )
    scored_pairs = with_cosine_similarity(
        pairs.select("place", "other_place", "co_stays"), places
    )
    return scored_pairs.filter(F.col("similarity") >= threshold).drop("co_stays")


def _dot_product(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _build_tile_blocks(interactions: DataFrame, tiles: int) -> DataFrame:
    """Return each pair of a user's per-tile history segments, sorted by block within partitions.

    Both joins are keyed on user and tile, so even the heaviest user's pairs are spread across many tasks.
    """
    tile = F.pmod(F.xxhash64("place"), tiles).alias("tile")
    segments = materialize(interactions.groupBy("user_code", tile).agg(visits()))
    left = segments.toDF("user_code", "down", "left")
    right = segments.toDF("user_code", "across", "right")
    user_tiles = segments.groupBy("user_code").agg(
        F.collect_list("tile").alias("tiles")
    )
    block_rows = user_tiles.withColumn("down", F.explode("tiles")).join(
        left, ["user_code", "down"]
    )
    col_tile = F.explode(
        F.filter("tiles", lambda other_tile: other_tile >= F.col("down"))
    )
    pairs = block_rows.select(
        "user_code", "down", "left", col_tile.alias("across")
    ).join(right, ["user_code", "across"])

    # Salt for skew: a hot place loads its tile's diagonal block fully, while the rest of that row and column share it.
    num_partitions = int(
        interactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.when(F.col("down") == F.col("across"), num_partitions).otherwise(
        math.ceil(num_partitions / tiles)
    )
    return (
        pairs.withColumn("block", F.col("down") * tiles + F.col("across"))
        .repartition(
            num_partitions, "block", F.pmod(F.xxhash64("user_code"), num_salts)
        )
        .sortWithinPartitions("block")
        .select("block", "left", "right")
    )
