"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

A variant of a line has an edit marker where a character was deleted, or where another line may have
an insertion. Two lines are within `k` edits if and only if they share a variant with `k` markers. Each
line is therefore compared only with the earliest line for each variant, however many lines share it.

A line of `n` characters has `2n + 1` single-marker variants, and nearly all match nothing. Variants
are therefore generated coarse to fine: deleting a whole gap (a character range) covers all variants
with a marker in that gap, and only gaps shared by two lines are split further. No matches are lost.

The implementation uses only DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.frames import (
    attach,
    hint_shuffle_hash,
    find_duplicate_groups,
    deduplicate_by_id,
)
from farelane.operators.lookup import salted_join
from farelane.session import Materializer, materialize_as_parquet, working_tables

# Lines never contain a newline, so it is safe to use as the edit marker.
_EDIT_MARKER = "\n"
_WHITESPACE = " \t\r\f\v"

# Maximum number of sub-gaps a gap is split into per round.
_GAP_FANOUT = 256


def drop_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 10
) -> DataFrame:
    """Remove the lines identified by `find_repeated_lines` from `text`, preserving all other columns."""
    df = documents.select("doc_id", "text", F.struct("*").alias("row"))
    df = _deduplicate_lines(df, max_edits, min_near_chars)
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )


def find_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 10
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and zero-based `removed_lines` for `documents(doc_id, text)`.

    Lines are split on line feeds and ordered by document id and line number. A line is removed if any
    earlier input line equals it, or is within `max_edits` character insertions, deletions and
    substitutions. Lines shorter than `min_near_chars` must match exactly, because a single edit makes
    them a different line. Blank lines are always kept. Each edit beyond the first multiplies the
    cost by twice the line length.

    Null text stays null, and text with all lines removed becomes empty. Rows with a null id are
    dropped, and for duplicate ids the row with the greatest text is kept. Other columns are ignored.
    """
    return _deduplicate_lines(
        documents.select("doc_id", "text"), max_edits, min_near_chars
    )


def _deduplicate_lines(
    documents: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("The number of edits cannot be negative.")
    documents = deduplicate_by_id(documents, "doc_id", "text")
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    with working_tables(documents.sparkSession) as materialize:
        positions = _find_duplicate_positions(
            texts, max_edits, min_near_chars, materialize
        ).select("place.*")
        line_numbers = F.array_sort(F.collect_set("number")).alias("removed_lines")
        removed = materialize_as_parquet(positions.groupBy("id").agg(line_numbers))
    df = _with_lines(attach(documents, "doc_id", hint_shuffle_hash(removed)))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    remaining_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    output_cols = {
        "text": F.coalesce(remaining_text, "text"),
        "removed_lines": F.coalesce("removed_lines", F.array()),
    }
    return df.withColumns(output_cols).drop("lines")


def _with_lines(texts: DataFrame) -> DataFrame:
    return texts.withColumn("lines", F.split("text", "\n"))


def _find_duplicate_positions(
    texts: DataFrame, max_edits: int, min_near_chars: int, materialize: Materializer
) -> DataFrame:
    """Return the position (`place`) of each line to remove. Text is shuffled only for lines with a candidate match."""
    lines = _with_lines(texts).select(
        "id", F.posexplode("lines").alias("number", "line")
    )
    lines = lines.filter(F.ltrim("line", F.lit(_WHITESPACE)) != "").select(
        F.struct("id", "number").alias("place"),
        F.unhex(F.sha1("line")).alias("digest"),
        F.length("line").alias("line_chars"),
        F.col("line").alias("variant"),
        F.array().cast("array<int>").alias("marks"),
    )
    # Enumerate every position for all edit markers except the last.
    for _ in range(max_edits - 1):
        lines = lines.withColumn(
            "mark", F.explode(F.sequence(F.lit(0), 2 * F.length("variant")))
        )
        variant_cols = {
            "variant": _apply_edit_marker(F.col("variant"), F.col("mark")),
            "marks": F.array_append("marks", F.col("mark")),
        }
        lines = lines.withColumns(variant_cols).drop("mark")
    keys = F.array(*[_gap_key(gap) for gap in _initial_gaps()])
    lines = materialize(
        lines.withColumn("chars", F.length("variant"))
        .withColumn("keys", keys)
        .drop("variant")
    )

    grouped = lines.groupBy("digest", "marks", "line_chars", "chars", "keys")
    first_occurrences = materialize(
        grouped.agg(F.min("place").alias("place"), F.count("*").alias("count"))
    )
    is_base_variant = F.forall("marks", lambda mark: mark == 0)
    duplicate_groups = first_occurrences.filter(is_base_variant & (F.col("count") > 1))
    originals = hint_shuffle_hash(
        duplicate_groups.select("digest", F.col("place").alias("earliest"))
    )
    occurrences = salted_join(
        lines.filter(is_base_variant),
        ["digest"],
        originals,
        how="inner",
        sizes=duplicate_groups,
    )
    exact_duplicates = occurrences.filter(F.col("place") != F.col("earliest")).select(
        "place"
    )
    if max_edits == 0:
        return exact_duplicates
    candidates = _find_candidates(
        first_occurrences.filter(F.col("line_chars") >= min_near_chars),
        texts,
        materialize,
    )
    return exact_duplicates.union(
        _find_near_duplicates(
            _build_variant_keys(candidates, materialize),
            candidates.drop("gaps"),
            max_edits,
            materialize,
        )
    )


def _find_candidates(
    first_occurrences: DataFrame, texts: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return `(place, marks, line, variant, gaps)` for lines that match another after deleting half of each."""
    half_keys = [
        F.struct(gap.alias("gap"), F.col("keys")[i].alias("key"))
        for i, gap in enumerate(_initial_gaps())
    ]
    gap_keys = first_occurrences.select(
        "place", "marks", F.inline(F.array(*half_keys))
    ).filter(_gap_width(F.col("gap")) > 0)
    candidates_by_doc = (
        _find_shared_gaps(gap_keys, materialize)
        .groupBy("place.id")
        .agg(F.collect_list(F.struct("*")).alias("wanted"))
    )
    candidate_lines = F.transform(
        "wanted", lambda row: row.withField("line", F.col("lines")[row.place.number])
    )
    df = materialize(
        _with_lines(texts.join(hint_shuffle_hash(candidates_by_doc), "id")).select(
            F.inline(candidate_lines)
        )
    )
    return df.withColumn(
        "variant", F.aggregate("marks", F.col("line"), _apply_edit_marker)
    )


def _build_variant_keys(candidates: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `(place, marks, gap, key)` for each single-character gap that another line may share."""

    def build_subgap_keys(
        df: DataFrame, step_fn: Callable[[Column], Column]
    ) -> DataFrame:
        gaps = F.explode(
            F.flatten(
                F.transform(
                    "gaps", lambda gap: _split_gap(gap, step_fn(_gap_width(gap)))
                )
            )
        )
        subgaps = df.select("place", "marks", "variant", gaps.alias("gap"))
        return materialize(
            subgaps.withColumn("key", _gap_key(F.col("gap"))).drop("variant")
        )

    max_width = (
        candidates.agg(F.max(F.array_max(F.transform("gaps", _gap_width)))).first()[0]
        or 1
    )
    df = candidates
    # With n rounds left, the number of sub-gaps is the n-th root of the gap width.
    for rounds_left in range(math.ceil(math.log(max_width, _GAP_FANOUT)), 1, -1):
        gap_keys = build_subgap_keys(
            df,
            lambda width, power=1 - 1 / rounds_left: F.ceil(width**power).cast("int"),
        )
        df = candidates.drop("gaps").join(
            _find_shared_gaps(gap_keys, materialize), ["place", "marks"]
        )
    return build_subgap_keys(df, lambda _: F.lit(1))


def _find_shared_gaps(gap_keys: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `(place, marks, gaps)` for gaps whose key also occurs in another line.

    The same lines share multiple gaps only within a run of one repeated character, so one gap is enough.
    """
    position_hash = F.xxhash64("place")
    group_hash = F.bit_xor(F.xxhash64("place", "marks", "gap.frame")).alias("company")
    shared = find_duplicate_groups(
        gap_keys,
        ["key"],
        materialize,
        group_hash,
        having=F.min(position_hash) != F.max(position_hash),
    )
    gaps_by_variant = shared.groupBy("place", "marks").agg(
        F.array_sort(F.collect_list(F.struct("company", "gap"))).alias("all")
    )
    first_per_group = F.filter(
        "all", lambda entry, i: ~entry.company.eqNullSafe(F.get("all", i - 1).company)
    )
    return gaps_by_variant.select("place", "marks", first_per_group.gap.alias("gaps"))


def _find_near_duplicates(
    gap_keys: DataFrame, variants: DataFrame, max_edits: int, materialize: Materializer
) -> DataFrame:
    """Return the positions of lines verified to be within `max_edits` of the earliest line sharing a variant."""
    pairs = find_duplicate_groups(
        gap_keys, ["key"], materialize, F.min("place").alias("earliest")
    )
    pairs = materialize(
        pairs.filter(F.col("place") != F.col("earliest")).dropDuplicates(
            ["place", "earliest"]
        )
    )
    earlier_lines = variants.select(
        F.col("place").alias("earliest"), F.col("line").alias("other")
    ).distinct()
    pairs = salted_join(pairs, ["earliest"], earlier_lines, how="inner").join(
        variants, ["place", "marks"]
    )

    # Levenshtein distance takes quadratic time, so compute it only between the first and last markers.
    pattern = F.concat_ws(_EDIT_MARKER, *_prefix_and_suffix(F.col("gap")))
    affix_cols = {
        "head": F.substring_index(pattern, _EDIT_MARKER, 1),
        "tail": F.substring_index(pattern, _EDIT_MARKER, -1),
    }
    pairs = pairs.withColumns(affix_cols)
    prefix_len = F.length("head")
    suffix_len = F.length("tail")
    substrings = [
        F.substr(name, prefix_len + 1, F.length(name) - prefix_len - suffix_len)
        for name in ("line", "other")
    ]
    affixes_match = (
        F.startswith("other", "head")
        & F.endswith("other", "tail")
        & (F.length("other") >= prefix_len + suffix_len)
    )
    return pairs.filter(
        affixes_match & (F.levenshtein(*substrings, max_edits) >= 0)
    ).select("place")


def _apply_edit_marker(variant: Column, mark: Column) -> Column:
    """Insert the edit marker before character `mark // 2`, or replace that character if `mark` is odd."""
    return F.overlay(variant, F.lit(_EDIT_MARKER), F.shiftright(mark, 1) + 1, mark % 2)


def _gap_struct(frame_length: Column, start: Column, stop: Column) -> Column:
    """Build the gap `[start, stop)` within `frame_length` characters, the length of the longer of two lines."""
    return F.struct(
        frame_length.alias("frame"), start.alias("start"), stop.alias("stop")
    )


def _initial_gaps() -> list[Column]:
    """Return the half-length gaps for a variant of length `chars`, as both the longer and the shorter of a pair."""
    frames = [
        (length, F.shiftright(length, 1))
        for length in (F.col("chars"), F.col("chars") + 1)
    ]
    return [
        gap
        for length, mid in frames
        for gap in (
            _gap_struct(length, F.lit(0), mid),
            _gap_struct(length, mid, length),
        )
    ]


def _split_gap(gap: Column, step: Column) -> Column:
    starts = F.sequence(gap.start, gap.stop - 1, step)
    return F.transform(
        starts,
        lambda start: _gap_struct(gap.frame, start, F.least(start + step, gap.stop)),
    )


def _gap_width(gap: Column) -> Column:
    return gap.stop - gap.start


def _prefix_and_suffix(gap: Column) -> tuple[Column, Column]:
    """Return the substrings of `variant` before and after the gap."""
    suffix_len = gap.frame - gap.stop
    return F.substr("variant", F.lit(1), gap.start), F.substr(
        "variant", -suffix_len, suffix_len
    )


def _gap_key(gap: Column) -> Column:
    return F.xxhash64(gap.frame, gap.start, gap.stop, *_prefix_and_suffix(gap))
