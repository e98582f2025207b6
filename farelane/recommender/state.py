"""Recommender model state, built from hotel bookings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.numbers import finite_or_null
from farelane.operators.lookup import collect_if_small
from farelane.recommender.similarity import (
    co_visits,
    squared_stays,
    with_cosine_similarity,
)
from farelane.session import materialize
from farelane.storage.versions import get_current_version_path, write_tables

_PRICE_COLUMNS = "price_sum double, price_count bigint, avg_price double"
_SCHEMAS = {
    "interactions": "user_code bigint, place string, stays bigint",
    "similarities": "place string, other_place string, shared_visitors bigint, co_stays double, similarity double",
    "places": f"place string, stay_count bigint, visitors bigint, {_PRICE_COLUMNS}, scaled_price double",
    "user_prices": f"user_code bigint, {_PRICE_COLUMNS}, budget double",
}
_PRICE_AGG_COLUMNS = ("price_sum", "price_count")

# Avoids division by zero in the budget calculation when all places have the same price.
_BUDGET_EPSILON = 1e-9

# An IN filter with more places than this costs more in query planning than it saves.
_MAX_FILTER_PLACES = 1_000


def count_stays(hotels: DataFrame) -> DataFrame:
    """Count `stays` (booking rows, not nights) per user and visited place."""
    return (
        hotels.filter(_is_valid_stay())
        .groupBy("user_code", "place")
        .agg(F.count("*").alias("stays"))
    )


@dataclass(frozen=True)
class RecommenderState:
    """Model state as four sparse tables. Sums are stored alongside means and cosines to allow incremental merges.

    - `interactions`: stay count per user and place.
    - `similarities`: cosine similarity of each ordered pair of places with a shared visitor.
    - `places`: stay count, visitor count and mean nightly price, which is also min-max scaled
      to [0, 1] as `scaled_price`.
    - `user_prices`: each user's mean nightly price, also expressed as a `budget` on the same scale.
    """

    interactions: DataFrame
    similarities: DataFrame
    places: DataFrame
    user_prices: DataFrame
    # True if users were filtered out, so the similarities can no longer be derived from the interactions.
    is_narrowed: bool = False

    @classmethod
    def build(cls, hotels: DataFrame) -> RecommenderState:
        """Build the state from a single scan of the bookings."""
        stay_totals = _aggregate_stays(hotels)
        interactions = stay_totals.filter(_is_valid_stay()).select(
            "user_code", "place", "stays"
        )
        return _assemble_state(
            interactions, [stay_totals], [stay_totals], partial(co_visits, interactions)
        )

    def merge(self, new_hotels: DataFrame) -> RecommenderState:
        """Return the state with new bookings merged in incrementally. The result equals a full rebuild.

        Co-visits are recomputed only for users with new stays: their old contribution to the sums
        is subtracted and their new contribution is added.
        """
        stay_totals = _aggregate_stays(new_hotels)
        new_stays = stay_totals.filter(_is_valid_stay())
        affected_users = new_stays.select("user_code").distinct()
        previous_stays = materialize(
            self.interactions.join(affected_users, "user_code", "left_semi")
        )
        merged_stays = materialize(
            _union_and_sum(
                [previous_stays, new_stays], ["user_code", "place"], ["stays"]
            )
        )
        interactions = self.interactions.join(
            affected_users, "user_code", "left_anti"
        ).unionByName(merged_stays)

        def merge_co_visits(catalog_size: int) -> DataFrame:
            sum_cols = ["shared_visitors", "co_stays"]
            retractions = co_visits(previous_stays, catalog_size).withColumns(
                {name: -F.col(name) for name in sum_cols}
            )
            contributions = [
                self.similarities,
                retractions,
                co_visits(merged_stays, catalog_size),
            ]
            return _union_and_sum(contributions, ["place", "other_place"], sum_cols)

        return _assemble_state(
            interactions,
            [self.places, stay_totals],
            [self.user_prices, stay_totals],
            merge_co_visits,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RecommenderState:
        """Load a saved state from the current version under `path`, or from a specific version directory."""
        version_dir = get_current_version_path(spark, path)
        return cls(
            **{
                name: spark.read.schema(ddl).parquet(f"{version_dir}/{name}")
                for name, ddl in _SCHEMAS.items()
            }
        )

    def save(self, output_dir: str) -> None:
        """Write the four tables to a new directory. Per-user tables are sorted to enable data skipping on lookups."""
        tables = {
            "interactions": self.interactions.orderBy("user_code", "place"),
            "similarities": self.similarities.sortWithinPartitions("place"),
            "places": self.places,
            "user_prices": self.user_prices.orderBy("user_code"),
        }
        write_tables(tables, output_dir)

    @property
    def catalog(self) -> DataFrame:
        """The places that can be recommended: those with at least one stay."""
        return self.places.filter(F.col("stay_count") > 0)

    def narrowed_to(self, users: DataFrame) -> RecommenderState:
        """Filter the state to `users` if they are few enough to broadcast. Their recommendations are unchanged."""
        collected_codes = collect_if_small(users.select("user_code"))
        if collected_codes is None:
            return self
        user_codes = F.broadcast(users.sparkSession.createDataFrame(collected_codes))
        interactions, user_prices = (
            df.join(user_codes, "user_code", "left_semi")
            for df in (self.interactions, self.user_prices)
        )
        return replace(
            self, interactions=interactions, user_prices=user_prices, is_narrowed=True
        )

    def of_traveller(self, user_code: int) -> RecommenderState:
        """Filter the state to one user using predicate pushdown. Their recommendations are unchanged."""
        is_target_user = F.col("user_code") == user_code
        interactions = self.interactions.filter(is_target_user)
        similarities = self.similarities
        visited = collect_if_small(interactions.select("place"), _MAX_FILTER_PLACES)
        if visited is not None:
            similarities = similarities.filter(
                F.col("place").isin(visited["place"].to_pylist())
            )
        return RecommenderState(
            interactions,
            similarities,
            self.places,
            self.user_prices.filter(is_target_user),
            True,
        )

    def entries(self) -> DataFrame:
        """Return the state as a single long-format table, for inspection and for comparing two states."""
        artifacts = {
            "interactions": (self.interactions, "stays"),
            "place_similarity": (self.similarities, "similarity"),
            "place_avg_price": (self.places, "avg_price"),
            "place_price_scaled": (self.places, "scaled_price"),
            "user_avg_price": (self.user_prices, "avg_price"),
        }
        labelled_dfs = [
            df.withColumns(
                {"artifact": F.lit(name), "amount": F.col(value_col).cast("double")}
            )
            for name, (df, value_col) in artifacts.items()
        ]
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
        )
        return unioned.select("artifact", "user_code", "place", "other_place", "amount")


def _is_valid_stay() -> Column:
    return F.col("user_code").isNotNull() & F.col("place").isNotNull()


def _aggregate_stays(hotels: DataFrame) -> DataFrame:
    # Keep null keys: a booking without a user still counts toward its place's mean price, and vice versa.
    price = finite_or_null("price")
    agg_exprs = [
        F.count("*").alias("stays"),
        F.sum(price).alias("price_sum"),
        F.count(price).alias("price_count"),
    ]
    return materialize(hotels.groupBy("user_code", "place").agg(*agg_exprs))


def _union_and_sum(
    dfs: Sequence[DataFrame], keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    unioned = reduce(
        DataFrame.union, [df.select(*keys, *sum_cols) for df in dfs]
    ).dropna(subset=list(keys))
    return unioned.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sum_cols])


def _assemble_state(
    interactions: DataFrame,
    place_totals: Sequence[DataFrame],
    user_totals: Sequence[DataFrame],
    compute_co_visits: Callable[[int], DataFrame],
) -> RecommenderState:
    avg_price = F.try_divide("price_sum", "price_count")
    popularity = interactions.groupBy("place").agg(
        F.sum("stays").alias("stay_count"),
        F.count("*").alias("visitors"),
        squared_stays(),
    )
    places = materialize(
        popularity.join(
            _union_and_sum(place_totals, ["place"], _PRICE_AGG_COLUMNS),
            "place",
            "right",
        )
        .fillna(0, subset=["stay_count", "visitors"])
        .withColumn("avg_price", avg_price)
    )
    num_places, *price_bounds = places.agg(
        F.count("*"), F.min("avg_price"), F.max("avg_price")
    ).first()
    min_price, max_price = (F.lit(price).cast("double") for price in price_bounds)

    price_offset = F.col("avg_price") - min_price
    price_range = max_price - min_price
    scaled_price = price_offset / F.when(price_range > 0, price_range).otherwise(1.0)
    unclipped = price_offset / (price_range + _BUDGET_EPSILON)
    budget = F.when(unclipped < 0, 0.0).when(unclipped > 1, 1.0).otherwise(unclipped)
    user_prices = _union_and_sum(
        user_totals, ["user_code"], _PRICE_AGG_COLUMNS
    ).withColumn("avg_price", avg_price)
    return RecommenderState(
        interactions=interactions,
        similarities=with_cosine_similarity(compute_co_visits(num_places), places),
        places=places.withColumn("scaled_price", scaled_price).drop("squared_stays"),
        user_prices=user_prices.withColumn("budget", budget),
    )
