"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Every
stage except the last preserves its input columns, regardless of their names.

The first stage filters out texts that are null or contain no letters. From the second stage on, the
id is a primary key: rows with a null id are dropped, and duplicate ids keep the row with the maximum
text. Documents that a stage leaves blank are also dropped. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import packing
from farelane.llm.jaccard_join import drop_similar_documents
from farelane.llm.language_id import UNDETERMINED, LanguageModel
from farelane.llm.line_dedup import drop_repeated_lines
from farelane.llm.passage_dedup import drop_repeated_passages
from farelane.llm.queries import (
    END_OF_DOCUMENT,
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
)
from farelane.llm.words import resolve_tokenizer_path
from farelane.session import materialize_as_parquet, ensure_parallelism, working_tables

# The predicted language must be more probable than all other languages combined.
MIN_LANGUAGE_SCORE = 0.5

# The detection threshold is low enough to catch fifty short words. A repeated passage is removed if it
# exceeds that word count, or reaches the byte limit (for scripts without spaces). Shorter quotations are kept.
MIN_REPEAT_BYTES = 200
PASSAGE_WORDS = 50
PASSAGE_BYTES = 400


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep the documents it classifies confidently."""
    model = LanguageModel.fit(docs, resolve_tokenizer_path(PIECE_MODEL))
    scored = model.predict(
        ensure_parallelism(docs).select("text", F.struct("*").alias("row"))
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line."""
    return _drop_blank_documents(drop_repeated_lines(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_similar_documents(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that still occur more than once."""
    return _drop_blank_documents(
        drop_repeated_passages(docs, MIN_REPEAT_BYTES, only_if=_is_long_passage)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and offset in that sequence."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")), expected_pieces=docs.count()
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_similar),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = PIPELINE_STAGES
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_as_parquet(last_stage(spark, docs, sf_dir))


def _is_long_passage(passage: Column) -> Column:
    word_count = F.regexp_count(passage.cast("string"), F.lit(r"\S+"))
    return (F.length(passage) >= PASSAGE_BYTES) | (word_count > PASSAGE_WORDS)


def _drop_blank_documents(docs: DataFrame) -> DataFrame:
    """Drop blank documents and recompute `n_chars` if the column exists."""
    docs = docs.filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
