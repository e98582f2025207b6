"""Language identification with unigram models that sum over all segmentations.

Each language assigns a probability to every piece in a shared, fixed vocabulary. A word's likelihood
is the product of its piece probabilities, summed over all segmentations with the forward algorithm.
The probabilities are learned by expectation maximisation (EM).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.llm.arrays import segment_sums
from farelane.llm.frames import (
    hash_bucket,
    repartition_for_compute,
    map_partitions,
    text_slices,
    with_arrow_column,
)
from farelane.llm.vocabulary import (
    NO_PIECE,
    Vocabulary,
    batch_by_length,
    load_vocabulary,
)
from farelane.llm.words import split_words
from farelane.session import create_local_dataframe, working_tables
from farelane.storage import files

UNDETERMINED = "und"

# Additive smoothing on the expected counts, so no piece has zero probability in any language.
_SMOOTHING = 0.05
_RESCALE_STEPS = 12
_LETTER_PATTERN = r"\pL"


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with `probabilities[piece, language]`. The last row is for out-of-vocabulary characters."""

    vocabulary_path: str
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        vocabulary_path: str,
        texts_per_language: int = 2_000,
        iterations: int = 3,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Fit a model on `labelled_df(text, lang)`, skipping rows with a null label or no letters.

        Trains on at most `texts_per_language` distinct, untruncated texts per language, sampled by
        hash. Priors are computed before sampling. Raises `ValueError` if there are more than
        `max_languages` labels, which bounds the size of the model sent to the executors.
        """
        spark = labelled_df.sparkSession
        vocab_size = load_vocabulary(vocabulary_path).size
        labelled_df = labelled_df.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        )
        labelled_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
        )
        language_counts = dict(
            labelled_df.groupBy("lang").count().orderBy("lang").head(max_languages + 1)
        )
        if len(language_counts) > max_languages:
            raise ValueError(
                f"There are more than {max_languages} languages; raise max_languages if that is right."
            )
        probabilities = np.full(
            (vocab_size + 1, len(language_counts)), 1 / (vocab_size + 1)
        )
        with working_tables(spark) as materialize:
            sample = _sample_per_language(
                labelled_df, language_counts, texts_per_language
            )
            word_counts = map_partitions(
                sample, _count_words, "language int, word string, count bigint"
            )
            by_word = repartition_for_compute(word_counts, ["word"]).groupBy(
                "language", "word"
            )
            word_counts = materialize(by_word.agg(F.sum("count").alias("count")))
            for _ in range(iterations):
                e_step = partial(_expected_counts, vocabulary_path, probabilities)
                partial_counts = map_partitions(
                    word_counts, e_step, "piece int, language int, uses double"
                )
                piece_counts = (
                    partial_counts.groupBy("piece", "language")
                    .agg(F.sum("uses").alias("uses"))
                    .toArrow()
                )
                smoothed_counts = np.full(probabilities.shape, _SMOOTHING)
                smoothed_counts[
                    piece_counts["piece"].to_numpy(),
                    piece_counts["language"].to_numpy(),
                ] += piece_counts["uses"].to_numpy()
                probabilities = smoothed_counts / smoothed_counts.sum(axis=0)
        row_counts = np.array(list(language_counts.values()), float)
        return cls(
            vocabulary_path,
            list(language_counts),
            row_counts / row_counts.sum(),
            probabilities,
        )

    def predict(self, df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace `lang_pred`, the most likely language of each full text, and `score`, its posterior.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the model has
        no languages. Ties are broken by language name. No rows are shuffled, dropped or merged.
        """
        texts = F.make_valid_utf8(F.col(text_column).cast("string"))
        predictions = with_arrow_column(
            df.drop("score"),
            "lang_pred",
            texts,
            self._classify,
            "language string, score double",
        )
        return predictions.withColumns(
            {
                "lang_pred": F.col("lang_pred.language"),
                "score": F.col("lang_pred.score"),
            }
        )

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Return log-likelihoods marginalised over all segmentations, indexed by `[word, language]`."""
        vocabulary = load_vocabulary(self.vocabulary_path)
        weights = _edge_weights(self.probabilities)
        result = np.zeros((len(words), len(self.languages)))
        for batch_indices, codes in batch_by_length(words):
            result[batch_indices] = _forward(
                _build_lattice(vocabulary, codes), weights
            )[-1]
        return result

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        arrays = {
            "priors": self.priors.tolist(),
            "probabilities": self.probabilities.tolist(),
        }
        files.write_json(spark, path, {"languages": self.languages, **arrays})

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, vocabulary_path: str
    ) -> LanguageModel:
        model_data = files.read_json(spark, path)
        return cls(
            vocabulary_path,
            model_data["languages"],
            np.array(model_data["priors"]),
            np.array(model_data["probabilities"]),
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        words, word_ids, offsets = _words(texts)
        if self.languages:
            word_log_likelihoods = np.ascontiguousarray(self.log_likelihoods(words).T)
            text_log_likelihoods = np.stack(
                [
                    segment_sums(column[word_ids], offsets)
                    for column in word_log_likelihoods
                ],
                axis=1,
            )
            has_words = text_log_likelihoods[:, 0] < 0
            log_joint = text_log_likelihoods[has_words] + np.log(self.priors)
            labels[has_words] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_words] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["language", "score"]
        )


def _sample_per_language(
    labelled_df: DataFrame, language_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to `limit` texts per language. Downsample by hash first to keep the ranking window small."""
    language_rows = [
        (name, index, count)
        for index, (name, count) in enumerate(language_counts.items())
    ]
    languages = create_local_dataframe(
        labelled_df.sparkSession,
        language_rows,
        "lang string, language int, total bigint",
    )
    downsampled = labelled_df.join(F.broadcast(languages), "lang").filter(
        hash_bucket(F.col("total"), "text") < 1.25 * limit
    )
    texts = downsampled.select(
        "language",
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("text").alias("key"),
    )
    texts = texts.distinct()
    rank = F.row_number().over(Window.partitionBy("language").orderBy("key"))
    sampled_keys = texts.select("language", "key", rank.alias("rank")).filter(
        F.col("rank") <= limit
    )
    return texts.join(
        F.broadcast(sampled_keys), ["language", "key"], "left_semi"
    ).select("language", "text")


def _words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and the offsets delimiting the texts.

    Words are lowercased, stripped of surrounding punctuation and prefixed with a space, the
    vocabulary's start-of-word marker. Words with no letters become empty strings.
    """
    words, offsets = split_words(texts)
    raw_words = words.dictionary_encode()
    stripped = pc.extract_regex(
        pc.utf8_lower(raw_words.dictionary),
        rf"(?s)(?P<core>{_LETTER_PATTERN}(?:.*[\pL\pM])?)",
    )
    normalized = (
        pc.utf8_replace_slice(pc.struct_field(stripped, "core"), 0, 0, " ")
        .fill_null("")
        .dictionary_encode()
    )
    word_ids = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
    return (
        normalized.dictionary.to_numpy(zero_copy_only=False).tolist(),
        word_ids,
        offsets,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in text_slices(full_batch["text"])
    ):
        for language in pc.unique(batch["language"]).to_pylist():
            words, word_ids, _ = _words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            yield [
                np.full(len(words), language),
                words,
                np.bincount(word_ids, minlength=len(words)),
            ]


def _expected_counts(
    path: str, probabilities: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compute expected piece counts from a partition's word counts using forward-backward (the E-step)."""
    vocabulary = load_vocabulary(path)
    weights = _edge_weights(probabilities)
    piece_counts = np.zeros(probabilities.shape)
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            language_weights = weights[:, [language]]
            for batch_indices, codes in batch_by_length(
                language_rows["word"].to_pylist()
            ):
                lattice = _build_lattice(vocabulary, codes)
                end_pos, lookback, word_index = np.nonzero(lattice != NO_PIECE)
                pieces = lattice[end_pos, lookback, word_index]
                word_length = len(codes)
                reversed_lattice = np.full_like(lattice, NO_PIECE)
                reversed_lattice[
                    word_length - 1 - end_pos + lookback, lookback, word_index
                ] = pieces
                log_alpha = _forward(lattice, language_weights)[..., 0]
                log_beta = _forward(reversed_lattice, language_weights)[..., 0]
                log_context = (
                    log_alpha[end_pos - lookback, word_index]
                    + log_beta[word_length - 1 - end_pos, word_index]
                    - log_alpha[word_length, word_index]
                )
                edge_counts = (
                    np.exp(log_context)
                    * language_weights[pieces, 0]
                    * language_rows["count"].to_numpy()[batch_indices[word_index]]
                )
                piece_counts[:, language] += np.bincount(
                    pieces, edge_counts, len(piece_counts)
                )
    yield [*np.nonzero(piece_counts), piece_counts[piece_counts != 0]]


def _build_lattice(vocabulary: Vocabulary, codes: np.ndarray) -> np.ndarray:
    """Build the segmentation lattice, mapping out-of-vocabulary characters to piece id `vocabulary.size`."""
    lattice = vocabulary.lattice(codes)
    lattice[:, 0][lattice[:, 0] == NO_PIECE] = vocabulary.size
    return lattice


def _edge_weights(probabilities: np.ndarray) -> np.ndarray:
    """Append a row of zeros to the probabilities, so that indexing with NO_PIECE gives zero weight."""
    return np.pad(probabilities, ((0, 1), (0, 0)))


def _forward(lattice: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Run the forward algorithm. Return the log of the total path weight, indexed by `[prefix length, word, language]`."""
    word_length, max_piece_length, num_words = lattice.shape
    alpha = np.ones((word_length + 1, num_words, weights.shape[1]))
    log_alpha, log_scale = np.zeros(alpha.shape), 0.0
    for end in range(1, word_length + 1):
        window_size = min(end, max_piece_length)
        edge_weights = weights.take(lattice[end - 1, :window_size], axis=0)
        alpha[end] = np.einsum(
            "pwl,pwl->wl", edge_weights, alpha[end - window_size : end][::-1]
        )
        log_alpha[end] = np.log(alpha[end]) + log_scale
        if end % _RESCALE_STEPS == 0:
            # Rescale periodically so that long products of probabilities don't underflow.
            alpha[end - window_size : end + 1] /= alpha[end].copy()
            log_scale = log_alpha[end]
    return log_alpha
