from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import words
from farelane.llm.words import WordCache, split_words

TEXTS = st.none() | st.text("ab\u00e9 \n", max_size=20) | st.just("x" * 60)
BATCHES = st.lists(st.lists(TEXTS, max_size=5), max_size=4)


def bracketed(distinct_words: list[str]) -> list[bytes]:
    return [f"<{word}>".encode() for word in distinct_words]


def encode_texts(cache: WordCache, texts: list[str | None]) -> list[bytes]:
    return cache.texts(*split_words(pa.array(texts, pa.string()))).to_pylist()


@settings(deadline=None)
@given(BATCHES, st.sampled_from([0, 3, 1_000]), st.booleans())
def test_encoding_is_unaffected_by_full_cache_or_hash_collisions(
    batches, capacity, force_collisions
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "MEMO_WORDS", capacity)
        if force_collisions:
            patch.setattr(
                words, "hash_spans", lambda data, starts, lengths: lengths % 2
            )
        cache = WordCache(bracketed)
        for texts in batches:
            assert encode_texts(cache, texts) == [
                b"".join(bracketed((text or "").split())) for text in texts
            ]


def test_cached_words_are_encoded_only_once():
    encoded_words = []

    def spy_encoder(distinct_words: list[str]) -> list[bytes]:
        encoded_words.extend(distinct_words)
        return bracketed(distinct_words)

    cache = WordCache(spy_encoder)
    batches = np.random.default_rng(15).integers(500, size=(6, 200)).astype(str)
    for batch in batches:
        encode_texts(cache, [" ".join(batch)])
    assert sorted(encoded_words) == np.unique(batches).tolist()
