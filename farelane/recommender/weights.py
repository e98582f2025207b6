"""Weights for combining the two components of a recommendation score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class Weights:
    """Weights of the collaborative filtering score and the price affinity score."""

    collab: float = 0.7
    price: float = 0.3

    def __post_init__(self) -> None:
        if not (self.collab >= 0 and self.price >= 0):
            raise ValueError(f"Weights must not be negative: {self}")

    def blend(self, collab_score: Column, affinity: Column) -> Column:
        return self.collab * collab_score + self.price * affinity
