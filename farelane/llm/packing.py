"""Training sequence packing using bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. Each piece is assigned to the open sequence with the
least free space that fits it. If none fits and the open-bin limit is reached, the fullest is closed.
"""

from __future__ import annotations

import math
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelane.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    buffers_to_strings,
)
from farelane.llm.frames import hash_bucket, map_partitions, text_slices
from farelane.llm.words import WordCache, split_words
from farelane.session import ensure_parallelism

SEQUENCE_TOKENS = 4096

# Target pieces per lane (an independently packed hash bucket). Each lane leaves its last sequences partly empty.
LANE_PIECES = 16_384

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize `documents(doc_id, text)`, append `end_id` to each, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. Null or empty text yields only `end_id`. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    return map_partitions(
        ensure_parallelism(texts),
        partial(_chunk_batches, tokenizer_path, end_id, capacity),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 4096,
    expected_pieces: int | None = None,
) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence to `pieces(doc_id, piece, length, ...)`.

    Pieces are hashed into lanes and sorted by descending length, then by id, so the result does not
    depend on input partitioning. Other columns are carried through the shuffle, so drop `ids` if you
    only need the layout. Pass an approximate `expected_pieces` to skip the count. A null length is
    treated as 0, and a piece that exceeds `capacity` raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    num_lanes = max(
        1,
        math.ceil(
            (pieces.count() if expected_pieces is None else expected_pieces)
            / LANE_PIECES
        ),
    )
    bucketed = pieces.select(
        hash_bucket(num_lanes, "doc_id", "piece", "length").alias("lane"),
        F.struct("*").alias("row"),
    )
    sort_keys = ["lane", F.desc("row.length"), "row.doc_id", "row.piece"]
    sorted_pieces = bucketed.repartition(num_lanes, "lane").sortWithinPartitions(
        sort_keys
    )
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id bigint, offset bigint"
    return map_partitions(
        sorted_pieces, partial(_pack_lanes, num_lanes, capacity, open_bins), schema
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Assemble packed pieces into training rows: `sequence_id`, `ids`, and the per-piece `doc_ids` and `offsets`."""
    parts = F.array_sort(
        F.collect_list(
            F.struct("offset", "doc_id", F.col("ids").cast("string").alias("ids"))
        )
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.array_join("parts.ids", "").cast("binary").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Tracks up to `limit` open bins, using a bitmask in which bit `n` is set if any bin has `n` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._rooms = self._open = self._made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin and return the bin id and the item's offset."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        if fit_mask := self._rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open >= self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._rooms))
            free_space, bin_id = self._capacity, self._made
            self._made += 1
        if free_space > length:
            self._by_room[free_space - length].append(bin_id)
            self._rooms |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        if len(self._by_room[free_space]) == 1:
            self._rooms ^= 1 << free_space
        self._open -= 1
        return self._by_room[free_space].pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _pack_lanes(
    num_lanes: int, capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    current_lane, bins = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for lane, length in zip(
            batch["lane"].to_pylist(),
            batch["row"].field("length").to_pylist(),
            strict=True,
        ):
            if lane != current_lane:
                current_lane = lane
                bins = OpenBins(capacity, open_bins)
            bin_id, offset = bins.place(length or 0)
            sequence_ids.append(bin_id * num_lanes + lane)
            offsets.append(offset)
        yield [*batch["row"].flatten(), sequence_ids, offsets]


def _chunk_batches(
    tokenizer_path: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    encoder = _load_encoder(tokenizer_path)
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in text_slices(input_batch["text"])
    ):
        data, offsets = strings_to_buffers(encoder.encode(batch["text"]))
        token_ids = np.insert(data.view("<u4"), offsets[1:] // 4, end_id)
        token_counts = np.diff(offsets) // 4 + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            capacity, token_counts[doc_indices] - piece_indices * capacity
        )
        piece_tokens = buffers_to_strings(
            token_ids.view(np.uint8), 4 * lengths_to_offsets(lengths)
        )
        yield [
            batch["doc_id"].take(doc_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
            piece_tokens,
        ]


class _Encoder:
    """Encodes text using a `tokenizers` file. Token ids are cached per word if the tokenizer discards whitespace."""

    def __init__(self, path: str):
        # Each task has one core, so a thread pool would only add time and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's a\tprobe ,  of 2\r\nlines. "
        can_cache_words = self._ids([probe]) == [b"".join(self._ids(probe.split()))]
        self._memo = WordCache(self._ids) if can_cache_words else None

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._memo:
            return self._memo.texts(*split_words(texts))
        return pa.array(self._ids(texts.fill_null("").to_pylist()), pa.large_binary())

    def _ids(self, texts: Iterable[str]) -> list[bytes]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        return [
            array("I", encoding.ids).tobytes()
            for batch in encoded_batches
            for encoding in batch
        ]


_load_encoder = cache(_Encoder)
