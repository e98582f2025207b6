"""Matrix multiplication kernels for the recommender, applied to Arrow batches inside Spark tasks.

Each traveller's visits are a list of `(place, stays)`. Block matrix multiplication replaces a
self-join and avoids producing a row per traveller and pair of places.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores equal to this many decimal places are tied, so floating-point noise cannot affect the ranking.
TIE_DECIMALS = 9
TIE_SCALE = 10.0**TIE_DECIMALS
_BLOCK_CELLS = 500_000

Batches = Iterable[pa.RecordBatch]


def co_visit_products(batches: Batches) -> Batches:
    """Sum the outer products of `left` and `right` over consecutive rows with the same `block`."""
    for batch in batches:
        for block in _split_batch_by_label(batch, batch["block"].to_numpy()):
            place_names = [
                pc.unique(block[side].flatten().field("place"))
                for side in ("left", "right")
            ]
            left, right = map(
                _build_stay_matrix, (block["left"], block["right"]), place_names
            )
            shared_visitors = (left != 0).astype(np.float64).T @ (right != 0).astype(
                np.float64
            )
            rows, columns = np.nonzero(shared_visitors)
            yield pa.record_batch(
                {
                    "block": np.full(len(rows), block["block"][0].as_py()),
                    "place": place_names[0].take(rows),
                    "other_place": place_names[1].take(columns),
                    "shared_visitors": shared_visitors[rows, columns].astype(np.int64),
                    "co_stays": (left.T @ right)[rows, columns],
                }
            )


class PlaceCatalog:
    """Scores the candidate `places` for travellers based on their `visits` and `budget`.

    `entries` holds a matrix in coordinate format: a `weight` per place `key` and `other_key`. If
    `is_factor` is false, it is the similarity matrix. Otherwise it is a place-by-account factor whose
    product with its transpose gives the similarities, and each traveller's `pulls` column holds the
    score contributions from all remaining accounts.
    """

    def __init__(
        self,
        places: pa.Table,
        entries: pa.Table,
        is_factor: bool,
        collab_weight: float,
        price_weight: float,
    ):
        places = places.sort_by("place")
        self._names = places["place"].combine_chunks()
        keys = places["key"].combine_chunks()
        self._stay_counts = places["stay_count"].to_numpy()
        self._prices = places["scaled_price"].to_numpy()
        self._collab_weight = collab_weight
        self._price_weight = price_weight
        self._is_factor = is_factor
        self._by_key = np.argsort(keys.to_numpy())
        self._sorted_keys = keys.to_numpy()[self._by_key]
        column_keys = pc.unique(entries["other_key"]).sort() if is_factor else keys
        self._matrix = np.zeros((len(keys), len(column_keys)))
        indices = _get_place_indices(entries["key"], keys), _get_place_indices(
            entries["other_key"], column_keys
        )
        self._matrix[indices] = entries["weight"].to_numpy()

    def unvisited_scores(self, batches: Batches) -> Batches:
        """Yield all score components for each traveller and unvisited candidate."""
        for block, unvisited, scores in self._scored(batches):
            rows, columns = np.nonzero(unvisited)
            keys = {
                "user_code": block["user_code"].take(rows),
                "place": self._names.take(columns),
            }
            yield pa.record_batch(
                keys | {name: values[rows, columns] for name, values in scores.items()}
            )

    def top_places(self, batches: Batches) -> Batches:
        """Yield each traveller's `top_n` unvisited places by score, or by popularity for cold-start travellers."""
        for block, unvisited, scores in self._scored(batches):
            is_cold_start = block["visits"].value_lengths().to_numpy() == 0
            sort_keys = np.where(
                is_cold_start[:, None],
                self._stay_counts,
                np.floor(scores["score"] * TIE_SCALE + 0.5),
            )
            rows, columns, ranks = _top_k_per_row(
                np.where(unvisited, sort_keys, -np.inf), block["top_n"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "user_code": block["user_code"].take(rows),
                    "place_rank": ranks.astype(np.int32),
                    "place": self._names.take(columns),
                    "score": pa.array(
                        scores["score"][rows, columns], mask=is_cold_start[rows]
                    ),
                }
            )

    def _scored(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict[str, np.ndarray]]]:
        for batch in batches:
            visit_counts = batch["visits"].value_lengths().to_numpy().astype(np.int64)
            cumulative_cells = np.cumsum(
                visit_counts * self._matrix.shape[1] + len(self._names)
            )
            if cumulative_cells.any():
                yield from (
                    (block, *self._score(block))
                    for block in _split_batch_by_label(
                        batch, cumulative_cells // _BLOCK_CELLS
                    )
                )

    def _score(self, block: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        rows, columns, stays = self._cells(block["visits"])
        unvisited = np.ones((block.num_rows, len(self._names)), bool)
        unvisited[rows, columns] = False

        collab_raw = np.zeros((block.num_rows, self._matrix.shape[1]))
        user_rows, start_offsets = np.unique(rows, return_index=True)
        collab_raw[user_rows] = np.add.reduceat(
            self._matrix[columns] * stays[:, None], start_offsets
        )
        if self._is_factor:
            collab_raw = collab_raw @ self._matrix.T
            contrib_rows, contrib_columns, contributions = self._cells(block["pulls"])
            collab_raw[contrib_rows, contrib_columns] += contributions
        collab_raw *= unvisited
        max_raw_score = collab_raw.max(axis=1)
        collab_score = (
            collab_raw / np.where(max_raw_score > 0, max_raw_score, 1.0)[:, None]
        )

        budgets = block["budget"].to_numpy(zero_copy_only=False)
        affinity = np.fmax(1 - np.abs(budgets[:, None] - self._prices), 0.0)
        score = self._collab_weight * collab_score + self._price_weight * affinity
        return unvisited, {
            "collab_raw": collab_raw,
            "collab_score": collab_score,
            "affinity": affinity,
            "score": score,
        }

    def _cells(
        self, entry_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Flatten lists of `(key, value)` into row indices, candidate indices and values."""
        rows, keys, values = _flatten_entries(entry_lists)
        return (
            rows,
            self._by_key[np.searchsorted(self._sorted_keys, keys.to_numpy())],
            values,
        )


def _top_k_per_row(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and 1-based rank of each row's top k finite values, breaking ties by lowest column."""
    max_k = np.clip(k_per_row.max(), 1, scores.shape[1])
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, -max_k)[:, [-max_k]]) & np.isfinite(scores)
    )
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    in_top_k = ranks <= k_per_row[rows]
    return rows[in_top_k], columns[in_top_k], ranks[in_top_k]


def _build_stay_matrix(visits: pa.ListArray, place_names: pa.Array) -> np.ndarray:
    rows, places, stays = _flatten_entries(visits)
    matrix = np.zeros((len(visits), len(place_names)))
    matrix[rows, _get_place_indices(places, place_names)] = stays
    return matrix


def _flatten_entries(
    entry_lists: pa.ListArray,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten lists of `(place, value)` into row indices, places and values."""
    places, values = entry_lists.flatten().flatten()
    return (
        np.repeat(np.arange(len(entry_lists)), entry_lists.value_lengths().to_numpy()),
        places,
        values.to_numpy(),
    )


def _get_place_indices(places: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each place in `value_set`, or -1 if it is not found."""
    return pc.index_in(places, value_set).fill_null(-1).to_numpy()


def _split_batch_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Split the batch into slices of consecutive rows with the same label. Labels must be non-negative."""
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    return (batch[start:stop] for start, stop in pairwise([*starts, batch.num_rows]))
