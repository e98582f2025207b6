"""Queries that run each corpus operator on a full table in a data directory, with production settings.

Every query takes `(spark, data_dir)`. Indexes, archives and shard maps are written to a new directory
under `spark.checkpoint.dir`; call the operator directly to choose the output path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm import packing, piece_coding, warc
from farelane.llm.embedding_dedup import find_near_duplicates
from farelane.llm.frames import hint_shuffle_hash
from farelane.llm.jaccard_join import find_similar_groups
from farelane.llm.language_id import LanguageModel
from farelane.llm.line_dedup import find_repeated_lines
from farelane.llm.nearest_neighbours import VectorIndex
from farelane.llm.passage_dedup import find_repeated_passages, find_repeated_word_spans
from farelane.llm.sharding import ShardInput, ShardMap
from farelane.llm.words import resolve_tokenizer_path
from farelane.session import ensure_parallelism, new_work_dir
from farelane.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `pages` table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every vector whose id is divisible by 100."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings_df, new_work_dir(spark, "vector-index"))
    return index.search(embeddings_df.filter(F.col("vec_id") % 100 == 0), k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 80% on five-word shingles."""
    return find_similar_groups(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = LanguageModel.fit(
        documents_df.filter(~F.col("held_out")), resolve_tokenizer_path(PIECE_MODEL)
    )
    return model.predict(ensure_parallelism(documents_df)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return the record metadata for each page."""
    archive_dir = new_work_dir(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.catalog(warc.read_archives(spark, archive_dir))
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate group at a cosine similarity threshold of 0.95, and add the audited recall."""
    groups_df, recall = find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups_df.withColumn("audited_recall", F.lit(recall))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (`slot`) in one of eight shards balanced by bytes. Identical texts are co-located."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    records = ShardInput(
        documents_df,
        key=F.col("text_hash"),
        size=F.col("size"),
        identity=F.col("doc_id"),
    )
    map_dir = new_work_dir(spark, "shard-map")
    version = ShardMap.plan(records, shards=8).save(spark, map_dir)
    sharded_df = ShardMap.load(spark, map_dir, version).arrange(records)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and report which were removed from each document."""
    return find_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether decoding restores its text."""
    documents_df = ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded_df = piece_coding.encode_and_check(
        documents_df, resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_ids"),
        "ids",
        "round_trips",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's placement and a checksum of its ids."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = packing.tokenize_and_chunk(
        documents_df, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        expected_pieces=documents_df.count(),
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages of at least 400 bytes, with a digest of the remaining text.

    `n_repeated_words` counts the words in repeated spans of over 50 words, including spans below the byte threshold.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.stop - span.start,
        )

    df = read_corpus_table(spark, data_dir, "documents")
    words_df = find_repeated_word_spans(df, min_words=51).select(
        "doc_id", sum_span_lengths("repeated").alias("n_repeated_words")
    )
    passages_df = find_repeated_passages(df, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return passages_df.join(hint_shuffle_hash(words_df), "doc_id")


QUERIES = (
    nearest_vectors,
    similar_documents,
    document_languages,
    archived_pages,
    similar_vectors,
    document_shards,
    documents_without_repeated_lines,
    document_pieces,
    packed_documents,
    repeated_passage_report,
)
