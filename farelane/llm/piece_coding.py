"""SentencePiece encoding and decoding, using a batched Viterbi search to encode.

Words of equal length are processed as a batch, one character per step. Each step takes a vectorised
maximum over the pieces ending at that position to get the best path so far and a backpointer.

For a unigram model, the best path is the encoding. BPE scores are merge priorities instead, and a path
is the BPE encoding if and only if every pair of adjacent pieces re-encodes to the same pair in isolation
(Berglund and van der Merwe, 2023). The search only allows such transitions, so the ids match
SentencePiece for both model types.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    lengths_to_offsets,
    buffers_to_strings,
)
from farelane.llm.frames import with_arrow_column
from farelane.llm.vocabulary import (
    NO_PIECE,
    Vocabulary,
    batch_by_length,
    load_vocabulary,
)
from farelane.llm.words import WordCache

_SPACE = ord(" ")
_PAIR_CACHE_BITS = 21


def encode(
    df: DataFrame, model_path: str, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add or replace `output_col` with the token ids of each full text, without shuffling, dropping or merging rows.

    Null text gives null and empty text gives an empty array. Out-of-vocabulary characters use byte fallback.
    So does U+2581, which SentencePiece itself treats as a space, so every text round-trips losslessly.
    The model must have byte pieces and must not normalize text.
    """
    _load_codec(model_path)
    texts = F.col(text_col).cast("string")
    return with_arrow_column(
        df,
        output_col,
        texts,
        lambda batch: _load_codec(model_path).encode(batch),
        "array<int>",
    )


def encode_and_check(
    df: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode each text into `ids` and add `round_trips`, which is true if decoding restores the text.

    Encoding and decoding share one Python worker, whereas chaining `encode` and `decode` needs two per task.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _load_codec(model_path).encode(texts)
        is_restored = pc.equal(
            _load_codec(model_path).decode(ids), texts.cast(pa.binary())
        ).fill_null(True)
        return pa.StructArray.from_arrays([ids, is_restored], ["ids", "round_trips"])

    _load_codec(model_path)
    encoded_df = with_arrow_column(
        df,
        "ids",
        F.col(text_col).cast("string"),
        round_trip,
        "ids array<int>, round_trips boolean",
    )
    return encoded_df.withColumns(
        {name: F.col("ids")[name] for name in ("ids", "round_trips")}
    )


def decode(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add or replace `output_col` with the text decoded from each array of token ids.

    A null array gives null. Control ids decode to an empty string. The unknown id, null or
    out-of-vocabulary ids, and invalid UTF-8 bytes become U+FFFD.
    """
    id_lists = F.col(ids_col).cast("array<int>")
    decoded_df = with_arrow_column(
        df,
        output_col,
        id_lists,
        lambda batch: _load_codec(model_path).decode(batch),
        "binary",
    )
    return decoded_df.withColumn(
        output_col, F.make_valid_utf8(F.col(output_col).cast("string"))
    )


class _Codec:
    def __init__(self, model_path: str):
        self._vocabulary = vocabulary = load_vocabulary(model_path)
        model = vocabulary.model
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        if model.unk_id() in self._byte_ids or model.normalize("ﬁ  A") != "▁ﬁ▁▁A":
            raise ValueError(
                f"{model_path} must have byte pieces, and only put a space before a text."
            )
        if any(" " in piece.lstrip(" ") for piece in vocabulary.ids):
            raise ValueError(f"{model_path} has pieces that span words.")

        scores = np.array(model.get_score(list(range(vocabulary.size))))
        # The last entry is the score of NO_PIECE, used for characters that need byte fallback.
        self._scores = np.append(scores, scores.min() - 10)
        self._merges = _BpeMerges(vocabulary, scores) if _is_bpe(vocabulary) else None
        self._memo = WordCache(self._encode_words)

        id_to_bytes = {idx: piece.encode() for piece, idx in vocabulary.ids.items()} | {
            model.unk_id(): "\ufffd".encode()
        }
        id_to_bytes |= {
            idx: bytes([value]) for value, idx in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(vocabulary.size)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = strings_to_buffers(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        # A word is a run of spaces plus the characters up to the next space.
        is_space = data == _SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        ids, id_offsets = strings_to_buffers(
            self._memo.texts(
                buffers_to_strings(data, bounds), np.searchsorted(bounds, offsets)
            )
        )
        return pa.ListArray.from_arrays(
            pa.array(id_offsets // 4, pa.int32()),
            ids.view(np.int32),
            mask=texts.is_null(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < self._vocabulary.size),
            ids,
            self._vocabulary.model.unk_id(),
        )
        data, offsets = strings_to_buffers(self._spellings.take(ids))
        texts = buffers_to_strings(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
        return pc.if_else(id_lists.is_valid(), texts, None).cast(pa.binary())

    def _encode_words(self, words: list[str]) -> np.ndarray:
        encoded = np.empty(len(words), object)
        for batch, code_points in batch_by_length(words):
            pieces, is_end = self._best_paths(self._vocabulary.lattice(code_points))
            ids = pieces.T[is_end.T]
            offsets = lengths_to_offsets(is_end.sum(axis=0))
            if (is_unknown := ids == NO_PIECE).any():
                fallback_bytes = [
                    chr(code_point).encode()
                    for code_point in code_points.T[is_end.T][is_unknown].tolist()
                ]
                token_counts = np.ones(len(ids), np.int64)
                token_counts[is_unknown] = list(map(len, fallback_bytes))
                ids = np.repeat(ids, token_counts)
                offsets = lengths_to_offsets(token_counts)[offsets]
                ids[ids == NO_PIECE] = self._byte_ids[
                    np.frombuffer(b"".join(fallback_bytes), np.uint8)
                ]
            encoded[batch] = buffers_to_strings(
                ids.view(np.uint8), 4 * offsets
            ).to_numpy(zero_copy_only=False)
        return encoded

    def _best_paths(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece of the best path to each `[position, word]`, and a mask of those on the final path."""
        word_length, _, num_words = lattice.shape
        word_idx = np.arange(num_words)
        best_score = np.zeros((word_length + 1, num_words))
        last_piece = np.full((word_length + 1, num_words), NO_PIECE, np.int32)
        backpointers = np.zeros((word_length + 1, num_words), np.int64)
        for end in range(1, word_length + 1):
            pieces = lattice[end - 1, :end]
            starts = slice(end - len(pieces), end)
            is_allowed = pieces != NO_PIECE
            is_allowed[0] = True
            if self._merges:
                prev_pieces = last_piece[starts][::-1]
                is_pair = (pieces != NO_PIECE) & (prev_pieces != NO_PIECE)
                is_allowed[is_pair] = self._merges.stay_apart(
                    prev_pieces[is_pair], pieces[is_pair]
                )
            scores = np.where(
                is_allowed, best_score[starts][::-1] + self._scores[pieces], -np.inf
            )
            # Break ties in favour of the longest piece.
            best = len(pieces) - 1 - scores[::-1].argmax(axis=0)
            best_score[end], last_piece[end], backpointers[end] = (
                scores[best, word_idx],
                pieces[best, word_idx],
                end - 1 - best,
            )
        is_end = np.zeros((word_length + 1, num_words), bool)
        positions = np.full(num_words, word_length)
        while positions.any():
            is_end[positions, word_idx] = True
            positions = backpointers[positions, word_idx]
        return last_piece[1:], is_end[1:]


class _BpeMerges:
    """BPE merge history: the first symbol, last symbol and next merge priority, indexed by `[piece, step]`."""

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray):
        ids, self._size = vocabulary.ids, vocabulary.size
        priority = {piece: float(scores[piece_id]) for piece, piece_id in ids.items()}
        shape = (self._size, max(map(len, ids)))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._next = np.full(shape, -np.inf)
        merges = {self._size**2: -np.inf}
        for piece, piece_id in ids.items():
            splits = ((piece[:pos], piece[pos:]) for pos in range(1, len(piece)))
            merges |= {
                ids[a] * self._size + ids[b]: priority[piece]
                for a, b in splits
                if a in ids and b in ids
            }
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = ids.get(
                    symbols[0], 0
                ), ids.get(symbols[-1], 0)
                pair_priorities = [
                    priority.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if pair_priorities:
                    if max(pair_priorities) == -np.inf:
                        raise ValueError(f"No merges lead to the piece {piece!r}.")
                    self._next[piece_id, step], pos = max(
                        pair_priorities
                    ), pair_priorities.index(max(pair_priorities))
                    symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        self._join_keys = np.array(sorted(merges))
        self._join_priorities = np.array(
            [merges[key] for key in self._join_keys.tolist()]
        )
        self._cache = np.full(2**_PAIR_CACHE_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the concatenated text of each pair of pieces as that same pair."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64
            >> np.uint64(64 - _PAIR_CACHE_BITS)
        ).view(np.int64)
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = self._cache[slots[misses]] = 2 * pair_keys[
                misses
            ] + self._replay(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces, returning False where a merge across their boundary takes priority."""
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(active):
            left_idx = (left[active], left_step)
            right_idx = (right[active], right_step)
            boundary_keys = (
                self._last[left_idx].astype(np.int64) * self._size
                + self._first[right_idx]
            )
            merge_idx = np.searchsorted(self._join_keys, boundary_keys)
            cross_priority = np.where(
                self._join_keys[merge_idx] == boundary_keys,
                self._join_priorities[merge_idx],
                -np.inf,
            )
            next_left = self._next[left_idx]
            next_right = self._next[right_idx]
            crosses_boundary = (cross_priority > next_left) & (
                cross_priority >= next_right
            )
            left_first = next_left >= next_right
            is_separate[active[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(next_left, next_right) > -np.inf
            )
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
            active = active[is_active]
        return is_separate


def _is_bpe(vocabulary: Vocabulary) -> bool:
    """Detect a BPE model. SentencePiece does not expose the model type, but only unigram supports n-best encoding."""
    try:
        vocabulary.model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


@cache
def _load_codec(model_path: str) -> _Codec:
    return _Codec(model_path)
