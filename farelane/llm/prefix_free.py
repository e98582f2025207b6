"""Suffix sorting with prefix-free parsing (Boucher et al., 2019), for the text within a single task.

A trigger is a window whose rolling hash meets a condition, and a phrase spans from one trigger
through the next. No phrase suffix longer than a trigger is a proper prefix of another. Text suffixes
can therefore be ordered by their phrase suffixes, with ties broken by the sequence of phrases that
follows. Only the dictionary (the distinct phrases) and the parse (the phrase sequence) need sorting,
and both are small for repetitive text.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from farelane.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    mask_low_bytes,
    lengths_to_offsets,
    concat_ranges,
    byte_windows,
)

WINDOW_BYTES = 8


def rolling_hashes(data: np.ndarray, window: int = WINDOW_BYTES) -> np.ndarray:
    """Return a 32-bit hash of the `window` bytes at each position, including the end position, which hashes to 0."""
    return (
        mask_low_bytes(byte_windows(data), window) * GOLDEN_RATIO_64 >> np.uint64(32)
    ).astype(np.uint32)


def find_trigger_positions(data: np.ndarray, max_gap: int, window: int) -> np.ndarray:
    """Return the start of each span of `max_gap + window` bytes whose first or last rolling hash is its minimum.

    The condition depends only on the span's content and, for any text, holds for at least one of every
    `max_gap` consecutive spans (closed syncmers; Edgar, 2021).
    """
    hashes = rolling_hashes(data, window)[: max(len(data) - window + 1, 0)]
    rolling_min, covered = hashes, 0
    while covered < max_gap:
        step = min(covered + 1, max_gap - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    return np.flatnonzero(
        (rolling_min == hashes[: len(rolling_min)]) | (rolling_min == hashes[max_gap:])
    )


def argsort_suffixes(
    data: np.ndarray, positions: np.ndarray, phrase_bytes: int = 48
) -> np.ndarray:
    """Return the indices that sort `positions` by the suffix of `data` starting at each position."""
    # The zero padding is a trigger, so the last phrase ends with a trigger like every other phrase.
    is_boundary = rolling_hashes(data) < 2**32 // phrase_bytes
    is_boundary[0] = True
    bounds = np.flatnonzero(is_boundary)
    text = data.tobytes() + bytes(WINDOW_BYTES)
    dictionary = {}
    phrases = (
        text[start : stop + WINDOW_BYTES] for start, stop in pairwise(bounds.tolist())
    )
    parse = np.array(
        [dictionary.setdefault(phrase, len(dictionary)) for phrase in phrases], np.int64
    )

    lengths = np.array([len(phrase) for phrase in dictionary], np.int64)
    phrase_offsets = lengths_to_offsets(lengths)
    suffix_lengths = -concat_ranges(-lengths, lengths)
    prefix_lengths = np.minimum(suffix_lengths, 7)
    prefixes = mask_low_bytes(
        byte_windows(np.frombuffer(b"".join(dictionary), np.uint8))[:-1], prefix_lengths
    ).byteswap()
    dictionary_ranks = _rank_suffixes(
        prefixes | prefix_lengths.view(np.uint64), suffix_lengths, 7
    )
    parse_ranks = _rank_suffixes(
        dictionary_ranks[phrase_offsets[parse]], np.arange(len(parse), 0, -1), 1
    )

    phrase_idx = np.cumsum(is_boundary, dtype=np.int32)[positions] - 1
    phrase_suffix_ranks = dictionary_ranks[
        (phrase_offsets[parse] - bounds[:-1])[phrase_idx] + positions
    ]
    next_parse_ranks = np.append(parse_ranks[1:] + 1, 0)[phrase_idx]
    return np.argsort(phrase_suffix_ranks * (len(parse) + 1) + next_parse_ranks)


def matches_previous(
    data: np.ndarray, positions: np.ndarray, order: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return whether each suffix in `order` shares its first `prefix_length` bytes with its predecessor.

    `positions` must be ascending. If a suffix and its predecessor both extend the next position's pair by
    the same byte, their common prefix is one byte longer, so only the ends of such chains are compared.
    """
    predecessors = np.empty_like(positions)
    predecessors[order] = np.roll(positions[order], 1)
    is_chained = (
        (np.diff(positions) == 1)
        & (np.diff(predecessors) == 1)
        & (data[positions] == data[predecessors])[:-1]
    )
    chain_ends = np.flatnonzero(np.append(~is_chained, True))
    match_ends = (
        _common_prefix_lengths(
            data, positions[chain_ends], predecessors[chain_ends], prefix_length
        )
        + chain_ends
    )
    matches = (
        np.repeat(match_ends, np.diff(chain_ends, prepend=-1))
        - np.arange(len(positions))
        >= prefix_length
    )[order]
    matches[0] = False
    return matches


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, stopping once it is at least `limit`."""
    windows = byte_windows(data, limit)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = windows[left + offset] ^ windows[right + offset]
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        equal_idx = np.flatnonzero(diff_bits == 0)
        active = active[equal_idx]
        left = left[equal_idx]
        right = right[equal_idx]
    return lengths


def _rank_suffixes(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Rank suffixes by prefix doubling. `keys` order their first `prefix_length` symbols; equal suffixes share a rank."""
    ranks = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys), dtype=np.int32)
    while len(active):
        order = np.argsort(keys)
        active = active[order]
        is_first = change_mask(keys[order])
        prev_ranks = ranks[active]
        idx = np.arange(len(active), dtype=np.int32)
        ranks[active] = (
            prev_ranks
            + np.maximum.accumulate(idx * is_first)
            - np.maximum.accumulate(idx * change_mask(prev_ranks))
        )
        active = active[~(is_first & np.append(is_first[1:], True))]
        active = active[suffix_lengths[active] >= prefix_length]
        next_ranks = np.where(
            suffix_lengths[active] > prefix_length,
            ranks.take(active + prefix_length, mode="clip") + 1,
            0,
        )
        keys = ranks[active].astype(np.int64) << 32 | next_ranks
        prefix_length = 2 * prefix_length
    return ranks.astype(np.int64)
