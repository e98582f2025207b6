"""Array-backed SentencePiece vocabulary and the lattice of all possible word segmentations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
from sentencepiece import SentencePieceProcessor

from farelane.llm.arrays import GOLDEN_RATIO_64, change_mask, lengths_to_offsets

NO_PIECE = -1

_SPACE_MARKER = "▁"
_DIRECTORY_SHIFT = np.uint64(46)
_BATCH_CHARACTERS = 65_536


class Vocabulary:
    """A SentencePiece model's vocabulary. `ids` maps text pieces, with space markers replaced by spaces, to ids.

    The hashes of all pieces and their prefixes are stored in sorted order. A substring is looked up
    by hash and extended only while it is a prefix of some piece.
    """

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        self.size = model.vocab_size()
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        text_ids = [
            i
            for i in range(self.size)
            if not any(check(i) for check in reserved_checks)
        ]
        self.ids = {
            model.id_to_piece(i).replace(_SPACE_MARKER, " "): i for i in text_ids
        }

        id_by_hash, multiplier = {2**64 - 1: NO_PIECE}, int(GOLDEN_RATIO_64)
        for piece, piece_id in self.ids.items():
            _, *prefix_hashes, piece_hash = accumulate(
                piece, lambda acc, c: (acc + ord(c) + 1) * multiplier % 2**64, initial=0
            )
            id_by_hash |= {
                key: id_by_hash.get(key, NO_PIECE) for key in prefix_hashes
            } | {piece_hash: piece_id}
        self._keys = np.array(sorted(id_by_hash), np.uint64)
        self._key_ids = np.array(
            [id_by_hash[key] for key in self._keys.tolist()], np.int32
        )
        leading_bits = np.arange(2 ** (64 - int(_DIRECTORY_SHIFT)), dtype=np.uint64)
        self._directory = np.searchsorted(
            self._keys, leading_bits << _DIRECTORY_SHIFT
        ).astype(np.int32)

    def lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points `[position, word]` to the ids of matching pieces `[end position, length - 1, word]`."""
        num_words = code_points.shape[1]
        flat_codes = code_points.ravel().astype(np.uint64) + np.uint64(1)
        ends = np.arange(len(flat_codes))
        keys = np.zeros(len(flat_codes), np.uint64)
        layers = []
        while len(ends):
            keys = (keys + flat_codes[ends]) * GOLDEN_RATIO_64
            indices = self._first_not_below(keys)
            matches = np.flatnonzero(self._keys[indices] == keys)
            ends, keys = ends[matches], keys[matches]
            layers.append(np.full(len(flat_codes), NO_PIECE, np.int32))
            layers[-1][ends] = self._key_ids[indices[matches]]
            num_extendable = np.searchsorted(ends, len(flat_codes) - num_words)
            ends = ends[:num_extendable] + num_words
            keys = keys[:num_extendable]
        while len(layers) > 1 and layers[-1].max() == NO_PIECE:
            layers.pop()
        return np.stack([layer.reshape(code_points.shape) for layer in layers], axis=1)

    def _first_not_below(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's lower bound, like `searchsorted`, starting from an index on the keys' leading bits."""
        indices = self._directory[(keys >> _DIRECTORY_SHIFT).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < keys[pending]]
        return indices


load_vocabulary = cache(Vocabulary)


def batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices and code points `[position, word]` for bounded batches of equal-length, non-empty words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(lengths)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    for group in np.split(order, np.flatnonzero(change_mask(lengths[order])))[1:]:
        length = lengths[group[0]]
        batch_size = max(1, _BATCH_CHARACTERS // length)
        for batch in np.split(group, range(batch_size, len(group), batch_size)):
            yield batch, code_points[offsets[batch] + np.arange(length)[:, None]]
