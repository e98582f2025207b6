from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.llm import queries
from farelane.llm.language_id import LanguageModel
from farelane.llm.vocabulary import load_vocabulary
from farelane.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    make_documents_df,
    random_text,
    read_column_by_key,
)
from tests.support import to_sorted_tuples

ALPHABETS = {"aa": "aeioulmnrst", "bb": "aeioulmnkzw", "cc": "абвгдежзик"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(7)
    rows = [
        (random_text(rng, 40, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, "aa"), ("123", "digits"), ("no label", None)],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(labelled, piece_model):
    return LanguageModel.fit(labelled, piece_model, texts_per_language=15)


def enumerate_segmentations(
    word: str, piece_ids: dict[str, int], unk_id: int
) -> list[list[int]]:
    split_points = [
        end for end in range(1, len(word) + 1) if end == 1 or word[:end] in piece_ids
    ]
    paths = [
        [piece_ids.get(word[:n], unk_id), *rest]
        for n in split_points
        for rest in enumerate_segmentations(word[n:], piece_ids, unk_id)
    ]
    return paths or [[]]


def test_word_likelihood_sums_over_all_segmentations(model, piece_model):
    vocabulary = load_vocabulary(piece_model)
    words = [" a", " station", " international", " абв", " a𝔘b", "x"]
    paths_per_word = [
        enumerate_segmentations(word, vocabulary.ids, vocabulary.size) for word in words
    ]
    expected = [
        sum(model.probabilities[path].prod(axis=0) for path in paths)
        for paths in paths_per_word
    ]
    np.testing.assert_allclose(model.log_likelihoods(words), np.log(expected))


def test_single_em_iteration_weights_segmentations_by_posterior(spark, piece_model):
    vocabulary = load_vocabulary(piece_model)
    counts = np.full(vocabulary.size + 1, 0.05)
    for word, frequency in ((" thertion", 2), (" a𝔘", 1)):
        paths = enumerate_segmentations(word, vocabulary.ids, vocabulary.size)
        weights = np.array([float(len(counts)) ** -len(path) for path in paths])
        for path, posterior in zip(paths, weights / weights.sum(), strict=True):
            np.add.at(counts, path, frequency * posterior)
    train_df = create_local_dataframe(
        spark, [("Thertion, a𝔘 (thertion) 42", "xx")], "text string, lang string"
    )
    fitted_model = LanguageModel.fit(train_df, piece_model, iterations=1)
    np.testing.assert_allclose(fitted_model.probabilities[:, 0], counts / counts.sum())


def test_classifies_unseen_texts_using_all_words(spark, model):
    rng = random.Random(8)
    cases = [
        (random_text(rng, 20, alphabet), language)
        for language, alphabet in ALPHABETS.items()
        for _ in range(10)
    ]
    cases.append(
        (
            f"{random_text(rng, 5_000, ALPHABETS['aa'])} {random_text(rng, 60_000, ALPHABETS['bb'])}",
            "bb",
        )
    )
    cases.append((random_text(rng, 2_000, ALPHABETS["cc"]).replace(" ", ""), "cc"))
    predictions = collect_by_key(
        model.predict(
            make_documents_df(spark, enumerate(text for text, _ in cases))
        ).drop("text")
    )
    assert [predictions[i][0] for i in range(len(cases))] == [
        language for _, language in cases
    ]
    assert all(0.9 < score <= 1 for _, score in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(ALPHABETS)
    for text, language, score in collect_by_key(
        model.predict(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)))
    ).values():
        if any(map(str.isalpha, text or "")):
            assert language in ALPHABETS and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_predict_preserves_duplicate_rows_and_overwrites_conflicting_columns(
    spark, model
):
    df = create_local_dataframe(
        spark,
        [("абв где жзик", "old", 1, 2)] * 2,
        "text string, score string, lang_pred int, row int",
    )
    assert (
        to_sorted_tuples(model.predict(df).select("row", "lang_pred", F.round("score")))
        == [(2, "cc", 1.0)] * 2
    )


def test_model_fit_on_empty_data_predicts_undetermined(spark, labelled, piece_model):
    empty_model = LanguageModel.fit(labelled.limit(0), piece_model, iterations=1)
    assert to_sorted_tuples(
        empty_model.predict(make_documents_df(spark, [(1, "text")]))
    ) == [(1, "text", "und", 0.0)]
    assert empty_model.predict(make_documents_df(spark, [])).isEmpty()


def test_fit_rejects_too_many_languages(labelled, piece_model):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(labelled, piece_model, max_languages=2)


def test_save_load_round_trip_preserves_scores(spark, model, piece_model, output):
    model.save(spark, output)
    loaded_model = LanguageModel.load(spark, output, piece_model)
    assert loaded_model.languages == model.languages
    assert (
        loaded_model.log_likelihoods([" salt"]) == model.log_likelihoods([" salt"])
    ).all()


def test_query_accuracy_on_held_out_documents(spark, medium_dir):
    labels = read_column_by_key(medium_dir, "documents", "doc_id", "lang")
    predictions = collect_by_key(queries.document_languages(spark, medium_dir))
    assert {key: row[0] for key, row in predictions.items()} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in labels
    }
    assert (
        np.mean(
            [
                language == labels[key]
                for key, (held_out, language, _) in predictions.items()
                if held_out
            ]
        )
        >= 0.97
    )
