"""Exact deduplication of long passages, using suffix sorting based on prefix-free parsing.

1. Parse the corpus into phrases. Triggers are spaced so that every substring of the minimum length
   contains a complete phrase, the same one at each occurrence. If that phrase is unique in the
   corpus, so is the substring, which rules out most of the text.
2. Assign the segments around the remaining phrases to the block where their phrase first occurs.
   This co-locates all occurrences of a substring in one block, whose text is highly repetitive.
3. Sort each block's suffixes using the suffix arrays of the dictionary and the parse
   (`prefix_free`). Equal substrings end up adjacent and are compared byte by byte.
4. Split blocks that are too large for one task into parts. To find duplicates across parts, shuffle
   64-bit fingerprints of their distinct substrings, bucketed into stripes the size of one part.

Word-level deduplication follows the same steps, with each word replaced by a 64-bit hash.
The `unit` is then one hash instead of one byte, leaving so few suffixes that step 3 needs no parse.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm import prefix_free
from farelane.llm.arrays import (
    strings_to_buffers,
    change_mask,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
    buffers_to_strings,
)
from farelane.llm.frames import (
    attach,
    hash_bucket,
    hint_shuffle_hash,
    find_duplicate_groups,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    with_arrow_column,
)
from farelane.llm.words import split_words
from farelane.operators.lookup import salted_join
from farelane.session import (
    Materializer,
    materialize_as_parquet,
    ensure_parallelism,
    working_tables,
)

# Target bytes of text per tile (the input to one suffix sort). Sorting needs about 100x this in memory.
TILE_BYTES = 768 * 1024

_BLOCK_BYTES = 4096
_MAX_SEGMENT_BYTES = 64 * 1024
_PARSE_BATCH_BYTES = 256 * 1024
_WORD_HASH_BYTES = 8

_SPANS_SCHEMA = "spans array<struct<id:bigint,start:int,stop:int>>"
_TILE_RESULT_SCHEMA = f"{_SPANS_SCHEMA}, block bigint, bundles array<struct<stripe:bigint,strings:binary>>"
_FINGERPRINT_DTYPE = np.dtype([("fingerprint", "<i8"), ("id", "<i8"), ("start", "<i4")])


def drop_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 400,
    only_if: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Remove the spans identified by `find_repeated_passages` from `text`, expanded to UTF-8 character boundaries.

    `only_if` is an additional predicate on the bytes of each whole passage. Null text stays null, and
    fully duplicated text becomes empty. Other columns are preserved.
    """
    df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    df = _with_duplicate_spans(df, min_bytes)
    if only_if:
        passages = F.filter(
            "removed",
            lambda span: only_if(
                F.substr("bytes", span.start + 1, span.stop - span.start)
            ),
        )
        df = df.withColumn("removed", passages)

    def align_to_char_boundary(position: Column, direction: int) -> Column:
        def is_continuation_byte(distance: int) -> Column:
            return F.substr(
                "bytes", position + distance * direction + 1, F.lit(1)
            ).between(F.lit(b"\x80"), F.lit(b"\xbf"))

        return position + direction * F.when(~is_continuation_byte(0), 0).when(
            ~is_continuation_byte(1), 1
        ).when(~is_continuation_byte(2), 2).otherwise(3)

    aligned_spans = F.transform(
        "removed",
        lambda span: _span_struct(
            align_to_char_boundary(span.start, -1), align_to_char_boundary(span.stop, 1)
        ),
    )
    text = F.when(F.size("removed") > 0, _remaining_text()).otherwise(F.col("text"))
    return (
        df.withColumn("removed", aligned_spans)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def find_repeated_passages(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the `removed` spans and the `kept` bytes for `documents(doc_id, text)`.

    Text is treated as UTF-8, and null as empty. A byte is removed if it is in a substring of `min_bytes`
    that also occurs at another position in any document. All occurrences are removed, and may overlap.
    Substrings never cross documents. `removed` lists the maximal spans as `(start, stop)`, in order.

    Rows with a null id are dropped, and for duplicate ids the row with the greatest text is kept.
    Other columns are ignored.
    """
    df = _with_duplicate_spans(documents.select("doc_id", "text"), min_bytes)
    num_bytes = F.length("bytes").cast("bigint")
    remaining_bytes = _remaining_text().cast("binary")
    return df.select(
        "doc_id", num_bytes.alias("n_bytes"), "removed", remaining_bytes.alias("kept")
    )


def find_repeated_word_spans(documents: DataFrame, min_words: int = 51) -> DataFrame:
    """Return `doc_id` and the `repeated` word spans for `documents(doc_id, text)`.

    A word is repeated if it is in a sequence of `min_words` that also occurs at another position,
    regardless of byte length. Words are split on any run of ASCII whitespace and compared exactly.
    Maximal spans are listed in order as `(start, stop)`, using zero-based word indices.

    Nulls, ids and other columns are handled as in `find_repeated_passages`.
    """
    if min_words < 1:
        raise ValueError("A passage takes at least 1 word.")
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    df = attach(
        documents,
        "doc_id",
        hint_shuffle_hash(
            _find_duplicate_spans(
                documents, _WORD_HASH_BYTES * min_words, _WORD_HASH_BYTES
            )
        ),
    )

    def to_word_span(span: Column) -> Column:
        return _span_struct(
            F.floor(span.start / _WORD_HASH_BYTES),
            F.floor(span.stop / _WORD_HASH_BYTES),
        )

    return df.select(
        "doc_id",
        F.transform(F.coalesce("removed", F.array()), to_word_span).alias("repeated"),
    )


def _with_duplicate_spans(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Add the columns `bytes` (the encoded text) and `removed` (its duplicate spans)."""
    if min_bytes < 3:
        raise ValueError("A passage takes at least 3 bytes.")
    documents = deduplicate_by_id(documents, "doc_id", "text")
    df = attach(
        documents,
        "doc_id",
        hint_shuffle_hash(_find_duplicate_spans(documents, min_bytes)),
    )
    return df.withColumns(
        {"bytes": _text_bytes(), "removed": F.coalesce("removed", F.array())}
    )


def _find_duplicate_spans(
    documents: DataFrame, min_bytes: int, unit: int = 1
) -> DataFrame:
    """Return `(id, removed)` for documents with duplicates. If `unit` is a word, spans are byte offsets into the hashes."""
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("id"), _text_bytes().alias("bytes")
    )
    with working_tables(documents.sparkSession) as materialize:
        tiles = _build_tiles(
            texts,
            materialize(_find_candidate_segments(texts, min_bytes, unit, materialize)),
            unit,
            materialize,
        )
        tile_results = materialize(
            map_groups(
                tiles,
                ["tile", "block"],
                partial(_find_tile_duplicates, min_bytes, unit),
                _TILE_RESULT_SCHEMA,
            )
        )
        bundles = tile_results.select("block", F.inline("bundles"))
        cross_part_spans = map_groups(
            bundles,
            ["block", "stripe"],
            partial(_find_stripe_duplicates, min_bytes, unit),
            _SPANS_SCHEMA,
        )
        spans = _merge_spans(
            tile_results.select("spans")
            .union(cross_part_spans)
            .select(F.inline("spans"))
        )
        removed = F.array_sort(F.collect_list(F.struct("start", "stop")))
        return materialize_as_parquet(spans.groupBy("id").agg(removed.alias("removed")))


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _span_struct(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _remaining_text() -> Column:
    """Return the `bytes` outside the `removed` spans as a string, which may not be valid UTF-8."""
    starts = F.array_prepend("removed.stop", 0)
    stops = F.array_append("removed.start", F.length("bytes"))
    segments = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substr("bytes", start + 1, stop - start).cast("string"),
    )
    return F.array_join(segments, "")


def _merge_spans(spans: DataFrame, *group_keys: str) -> DataFrame:
    """Merge adjacent or overlapping spans that share a document and the same `group_keys` values."""
    window = Window.partitionBy("id", *group_keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.repartition("id").withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "id", *group_keys, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "run"
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, unit: int, materialize: Materializer
) -> DataFrame:
    """Return `(id, block, start, length)` segments that together cover each candidate substring once."""
    schema = "id bigint, start int, stop int, phrase bigint"
    phrases = materialize(
        map_partitions(
            ensure_parallelism(texts), partial(_parse_phrases, min_bytes, unit), schema
        )
    )
    # A single sort key that orders by document, then by block within the document.
    block_key = F.shiftleft(F.xxhash64("id"), 20) + F.floor(
        F.col("stop") / _BLOCK_BYTES
    )
    duplicate_phrases = find_duplicate_groups(
        phrases, ["phrase"], materialize, F.min(block_key).alias("block")
    )
    segments = _merge_spans(
        duplicate_phrases.withColumn(
            "section", F.floor(F.col("start") / _MAX_SEGMENT_BYTES)
        ),
        "block",
        "section",
    )
    return segments.select(
        "id",
        "block",
        "start",
        (F.col("stop") - F.col("start") + min_bytes - unit).alias("length"),
    )


def _build_tiles(
    texts: DataFrame, segments: DataFrame, unit: int, materialize: Materializer
) -> DataFrame:
    """Return segment bytes keyed by `(tile, block)`. Small blocks share tiles and have null `block` and `parts`."""
    num_tiles = math.ceil((segments.agg(F.sum("length")).first()[0] or 1) / TILE_BYTES)
    size_aggs = F.count("*").alias("count"), F.ceil(F.sum("length") / TILE_BYTES).alias(
        "parts"
    )
    large_blocks = materialize(
        segments.groupBy("block").agg(*size_aggs).filter(F.col("parts") > 1)
    )
    is_large = F.col("parts").isNotNull()
    tile = F.when(is_large, hash_bucket(F.col("parts"), "id", "start")).otherwise(
        hash_bucket(num_tiles, "block")
    )
    segment = F.struct(
        tile.alias("tile"),
        F.when(is_large, F.col("block")).alias("block"),
        "parts",
        "start",
        "length",
    )
    segments_with_parts = salted_join(
        segments, ["block"], large_blocks.drop("count"), sizes=large_blocks
    )
    candidate_docs = texts.join(
        hint_shuffle_hash(
            segments_with_parts.groupBy("id").agg(
                F.collect_list(segment).alias("stretches")
            )
        ),
        "id",
    )
    if unit == _WORD_HASH_BYTES:
        candidate_docs = with_arrow_column(
            candidate_docs, "bytes", F.col("bytes"), _word_hashes, "binary"
        )

    def add_segment_text(segment: Column) -> Column:
        return segment.withField(
            "text", F.substr("bytes", segment.start + 1, segment.length)
        )

    return candidate_docs.select(
        "id", F.inline(F.transform("stretches", add_segment_text))
    ).drop("length")


def _word_hashes(texts: pa.Array) -> pa.Array:
    """Return the concatenated word hashes for each text."""
    words, bounds = split_words(texts.cast(pa.large_binary()).view(pa.large_string()))
    data, offsets = strings_to_buffers(words)
    lengths = np.diff(offsets)
    hashes = hash_spans(data, offsets[:-1][lengths > 0], lengths[lengths > 0])
    return buffers_to_strings(
        hashes.view(np.uint8),
        _WORD_HASH_BYTES * lengths_to_offsets(lengths > 0)[bounds],
    ).cast(pa.binary())


def _parse_phrases(
    min_bytes: int, unit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each phrase's hash and the start offsets `[start, stop)` of substrings that have it as their first phrase."""
    window = min(prefix_free.WINDOW_BYTES, min_bytes - 2)
    # `min_bytes` must cover under one gap to the first trigger, one gap to the next, and that trigger's length.
    gap = (min_bytes + 1 - window) // 3
    for batch in batches:
        texts = batch["bytes"]
        for row_slice in slice_by_size(
            np.diff(strings_to_buffers(texts)[1]), _PARSE_BATCH_BYTES
        ):
            data, offsets = strings_to_buffers(
                _word_hashes(texts[row_slice])
                if unit == _WORD_HASH_BYTES
                else texts[row_slice]
            )
            triggers = prefix_free.find_trigger_positions(data, gap, window)
            doc_indices = np.searchsorted(offsets, triggers, "right") - 1
            starts = np.maximum(np.append(0, triggers + 1)[:-1], offsets[doc_indices])
            stops = np.minimum(triggers, offsets[doc_indices + 1] - min_bytes) + 1
            starts = starts + -starts % unit
            stops = stops + -stops % unit
            nonempty = np.flatnonzero(starts < stops)
            phrase_hashes = hash_spans(
                data,
                triggers[nonempty],
                triggers[nonempty + 1] - triggers[nonempty] + gap + window,
            )
            doc_offsets = offsets[doc_indices[nonempty]]
            ids = batch["id"].to_numpy()[row_slice][doc_indices[nonempty]]
            yield [
                ids,
                starts[nonempty] - doc_offsets,
                stops[nonempty] - doc_offsets,
                phrase_hashes.view(np.int64),
            ]


def _find_tile_duplicates(min_bytes: int, unit: int, tile: pa.Table) -> list:
    """Return one row with a tile's duplicate spans and, if its block was split, its distinct substring fingerprints."""
    data, offsets = strings_to_buffers(tile["text"])
    counts = (np.diff(offsets) - min_bytes) // unit + 1
    positions = unit * concat_ranges(offsets[:-1] // unit, counts)
    if unit == _WORD_HASH_BYTES:
        ranks = _rank_word_suffixes(data.view(np.uint64), min_bytes // unit)[
            positions // unit
        ]
        order = np.argsort(ranks)
        matches = ~change_mask(ranks[order])
    else:
        order = prefix_free.argsort_suffixes(data, positions)
        matches = prefix_free.matches_previous(data, positions, order, min_bytes)

    ids = np.repeat(tile["id"].to_numpy(), counts)
    starts = unit * concat_ranges(tile["start"].to_numpy() // unit, counts)
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[order] = matches | np.append(matches[1:], False)
    spans = _build_spans(ids[is_duplicate], starts[is_duplicate], min_bytes, unit)
    bundles = []
    if num_parts := tile["parts"][0].as_py():
        distinct = np.sort(order[~matches])
        fingerprints = hash_spans(
            data, positions[distinct], np.full(len(distinct), min_bytes)
        ).view(np.int64)
        records = np.rec.fromarrays(
            [fingerprints, ids[distinct], starts[distinct]], _FINGERPRINT_DTYPE
        )
        records = records[np.argsort(fingerprints % num_parts)]
        stripes, stripe_offsets = np.unique(
            records.fingerprint % num_parts, return_index=True
        )
        bundles = [
            (stripe, stripe_records.tobytes())
            for stripe, stripe_records in zip(
                stripes, np.split(records, stripe_offsets[1:]), strict=True
            )
        ]
    return [spans, [tile["block"][0].as_py()], [bundles]]


def _rank_word_suffixes(words: np.ndarray, length: int) -> np.ndarray:
    """Rank the suffixes of `words` by their first `length` words using prefix doubling. Equal prefixes share a rank."""
    ranks = np.unique(words, return_inverse=True)[1]
    prefix_len = 1
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_len = prefix_len + step
    return ranks


def _find_stripe_duplicates(min_bytes: int, unit: int, bundles: pa.Table) -> list:
    """Return one row with the spans of substrings whose fingerprint occurs in more than one part of a block."""
    records = strings_to_buffers(bundles["strings"])[0].view(_FINGERPRINT_DTYPE)
    _, inverse, counts = np.unique(
        records["fingerprint"], return_inverse=True, return_counts=True
    )
    duplicates = np.sort(records[counts[inverse] > 1], order=["id", "start"])
    return [_build_spans(duplicates["id"], duplicates["start"], min_bytes, unit)]


def _build_spans(
    ids: np.ndarray, starts: np.ndarray, min_bytes: int, unit: int
) -> pa.Array:
    """Build a single list of the spans covered by the substrings, merging those that start one unit apart."""
    is_span_start = change_mask(ids) | change_mask(
        starts - unit * np.arange(len(starts))
    )
    span_fields = [
        ids[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + min_bytes,
    ]
    return pa.ListArray.from_arrays(
        [0, is_span_start.sum()],
        pa.StructArray.from_arrays(span_fields, ["id", "start", "stop"]),
    )
