"""Word splitting and cached per-word encoding. A corpus has far fewer distinct words than total words."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.arrays import strings_to_buffers, hash_spans, buffers_to_strings

# A full cache uses about 50 MB per Python worker.
MEMO_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default `$TOKENIZER_DIR`). It must exist on every node."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and per-text offsets. Words may be empty."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    return word_lists.flatten(), word_lists.offsets.to_numpy()


class WordCache:
    """Per-word encoder that caches the first `MEMO_WORDS` distinct words, which typically include the frequent ones.

    Words and encodings are stored in flat arrays, which use a third of the memory of a dict. Lookups are
    by hash followed by an equality check, so a collision only causes the later word to be re-encoded.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes]]):
        self._encode = encode
        self._words = self._codes = pa.array([b""], pa.large_binary())
        self._sorted_keys = _keys(self._words)
        self._places = np.zeros(1, np.int32)

    def texts(self, words: pa.Array, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Encode `words` and concatenate the results for each text, as delimited by `offsets`."""
        dict_array = words.cast(pa.large_binary()).dictionary_encode()
        data, word_offsets = strings_to_buffers(
            self._codes_of(dict_array.dictionary).take(dict_array.indices)
        )
        return buffers_to_strings(data, word_offsets[offsets])

    def _codes_of(self, distinct_words: pa.Array) -> pa.Array:
        cache_indices = self._places.take(
            np.searchsorted(self._sorted_keys, _keys(distinct_words)), mode="clip"
        )
        is_miss = pc.not_equal(self._words.take(cache_indices), distinct_words)
        misses = distinct_words.filter(is_miss)
        codes = pa.array(
            self._encode(
                [word.decode(errors="replace") for word in misses.to_pylist()]
            ),
            pa.large_binary(),
        )
        if len(self._words) < MEMO_WORDS:
            cacheable = np.flatnonzero(
                pc.binary_length(misses).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )
            to_cache = cacheable[: MEMO_WORDS - len(self._words)]
            self._remember(misses.take(to_cache), codes.take(to_cache))
        return pc.replace_with_mask(self._codes.take(cache_indices), is_miss, codes)

    def _remember(self, words: pa.Array, codes: pa.Array) -> None:
        keys = _keys(words)
        order = np.argsort(keys)
        insert_positions = np.searchsorted(self._sorted_keys, keys[order], "right")
        self._sorted_keys = np.insert(self._sorted_keys, insert_positions, keys[order])
        self._places = np.insert(
            self._places, insert_positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._codes = pa.concat_arrays([self._codes, codes])


def _keys(words: pa.Array) -> np.ndarray:
    """Return the hash of each word. Empty words hash to 0."""
    data, offsets = strings_to_buffers(words)
    keys = np.zeros(len(words), np.uint64)
    lengths = np.diff(offsets)
    keys[lengths > 0] = hash_spans(
        data, offsets[:-1][lengths > 0], lengths[lengths > 0]
    )
    return keys
