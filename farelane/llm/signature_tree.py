"""A signature tree for a similarity self-join of the token sets within one task, using dual-tree traversal."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from farelane.llm.arrays import change_mask, mix64

_BITS_PER_TOKEN = 8
_MAX_BITMAP_WORDS = 1024
_COMPARISON_BATCH_WORDS = 250_000


class _Level(NamedTuple):
    """One level of the tree. Node `n` is the parent of nodes `2n` and `2n + 1` in the level below."""

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    # Maximum per-set counts of tokens shared with other sets, and of shared tokens lost to bitmap collisions.
    shared: np.ndarray
    hidden: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    def parents(self) -> _Level:
        reducers = (
            np.bitwise_or,
            np.minimum,
            np.maximum,
            np.maximum,
            np.maximum,
            np.minimum,
            np.maximum,
        )
        return _Level(
            *[
                _reduce_pairs(reducer, values)
                for reducer, values in zip(reducers, self, strict=True)
            ]
        )


class SignatureTree:
    """A binary tree over non-empty sets of 64-bit tokens. The sets must be sorted by block, then by size.

    Each node stores the bitwise OR of its sets' token bitmaps and the range of their sizes. Only sets in
    the same block are compared.
    """

    def __init__(self, token_sets: Sequence[np.ndarray], blocks: np.ndarray):
        self._sets = token_sets
        self._levels = [_build_leaves(token_sets, blocks)]
        while len(self._levels[-1].bitmap) > 1:
            self._levels.append(self._levels[-1].parents())
        self.verified_pairs = 0

    def components(self, threshold_pct: int, initial_labels: np.ndarray) -> np.ndarray:
        """Return component labels, merging `initial_labels` for pairs with Jaccard similarity of at least `threshold_pct`.

        Node pairs are traversed depth first from the root. A pair is pruned if the upper bound on its overlap
        is too low, or if all its sets already share a label. A near-duplicate group therefore needs about
        one exact comparison per member. Merged sets take the smallest of their labels.
        """
        labels = initial_labels.copy()
        root = np.zeros(1, np.int64)
        label_ranges = self._label_ranges(labels)
        batch_size = max(
            16, _COMPARISON_BATCH_WORDS // self._levels[0].bitmap.shape[1] // 4
        )
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            min_label, max_label = label_ranges[height]
            labels_differ = np.minimum(min_label[left], min_label[right]) < np.maximum(
                max_label[left], max_label[right]
            )
            left, right = _filter_candidate_pairs(
                self._levels[height],
                left[labels_differ],
                right[labels_differ],
                threshold_pct,
            )
            if height:
                left, right = (2 * left[:, None] + [0, 0, 1, 1]).ravel(), (
                    2 * right[:, None] + [0, 1, 0, 1]
                ).ravel()
                is_valid = (left <= right) & (
                    right < len(self._levels[height - 1].bitmap)
                )
                left, right = left[is_valid], right[is_valid]
                stack += [
                    (height - 1, left[i : i + batch_size], right[i : i + batch_size])
                    for i in range(0, len(left), batch_size)
                ]
            elif self._link(labels, left, right, threshold_pct):
                label_ranges = self._label_ranges(labels)
        return labels

    def _link(
        self,
        labels: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        threshold_pct: int,
    ) -> bool:
        """Verify pairs by exact Jaccard similarity, merge the labels of matches in place, and return whether any merged."""
        merged = False
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            if labels[a] != labels[b]:
                self.verified_pairs += 1
                overlap = len(
                    np.intersect1d(self._sets[a], self._sets[b], assume_unique=True)
                )
                if 100 * overlap >= threshold_pct * (
                    len(self._sets[a]) + len(self._sets[b]) - overlap
                ):
                    min_label, max_label = sorted((labels[a], labels[b]))
                    labels[labels == max_label] = min_label
                    merged = True
        return merged

    def _label_ranges(self, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        ranges = [(labels, labels)]
        for _ in self._levels[1:]:
            ranges.append(
                (
                    _reduce_pairs(np.minimum, ranges[-1][0]),
                    _reduce_pairs(np.maximum, ranges[-1][1]),
                )
            )
        return ranges


def _build_leaves(token_sets: Sequence[np.ndarray], blocks: np.ndarray) -> _Level:
    """Build the leaf level. Tokens unique to one set in a block cannot add to an overlap, so the bitmaps omit them."""
    sizes = np.array([len(tokens) for tokens in token_sets])
    tokens = np.concatenate(token_sets) + np.repeat(
        mix64(blocks.astype(np.uint64)), sizes
    )
    order = np.argsort(tokens)
    is_first = change_mask(tokens[order])
    shared_idx = order[~(is_first & np.append(is_first[1:], True))]
    set_idx = np.repeat(np.arange(len(token_sets)), sizes)[shared_idx]

    num_words = min(
        _MAX_BITMAP_WORDS,
        _BITS_PER_TOKEN * len(shared_idx) // len(token_sets) // 64 + 1,
    )
    bits = np.zeros((len(token_sets), 64 * num_words), bool)
    bits[set_idx, tokens[shared_idx] % np.uint64(64 * num_words)] = True
    bitmap = np.packbits(bits, axis=1).view(np.uint64)
    shared_counts = np.bincount(set_idx, minlength=len(token_sets))
    return _Level(
        bitmap,
        sizes,
        sizes,
        shared_counts,
        shared_counts - _popcount(bitmap),
        blocks,
        blocks,
    )


def _filter_candidate_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs whose sets could meet the similarity threshold. Requires `left <= right`."""

    def pair_min(values: np.ndarray) -> np.ndarray:
        return np.minimum(values[left], values[right])

    passes_size_filter = 100 * pair_min(level.largest) >= threshold_pct * np.maximum(
        level.smallest[left], level.smallest[right]
    )
    is_candidate = passes_size_filter & (
        level.last_block[left] >= level.first_block[right]
    )
    left, right = left[is_candidate], right[is_candidate]
    common_bits = _popcount(level.bitmap[left] & level.bitmap[right])
    max_overlap = np.minimum(
        common_bits + pair_min(level.hidden), pair_min(level.shared)
    )
    passes_overlap_filter = 100 * max_overlap >= threshold_pct * (
        level.smallest[left] + level.smallest[right] - max_overlap
    )
    return left[passes_overlap_filter], right[passes_overlap_filter]


def _reduce_pairs(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
    return reducer.reduceat(values, np.arange(0, len(values), 2))


def _popcount(bitmap: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
