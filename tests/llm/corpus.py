"""Small test corpora and reference implementations for verifying the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelane.session import create_local_dataframe

# Synthetic texts covering empty values, unusual whitespace, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 - 6!",
    "  two  spaces \n\nand lines\r\n",
    "Straße ÉCOLE İstanbul ΟΔΟΣ e\u0301 \u0301a ﬁ",
    "日本語のテキスト、空白なし。",
    "🙂🙃 𝔘𝔫𝔦 \u00a0\u2003\u2028",
    "nul\x00and\x1fcontrols\x7f \ufffd",
    "<s> </s> <unk> <0x41> <|endoftext|> it's",
]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def mutate_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def read_column_by_key(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_by_key(df: DataFrame) -> dict:
    """Collect `df` into a dict mapping the first column, which must be unique, to the remaining columns."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_groups(
    texts: Mapping[int, str | None], shingle_size: int = 5, threshold_pct: int = 80
) -> dict:
    def extract_shingles(text: str | None) -> set:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingles = {key: extract_shingles(text) for key, text in texts.items()}
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in pairs
        if n and 100 * n >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return {
        key: (len(shingles[key]), root)
        for key, root in reference_connected_components(shingles, edges).items()
    }


def brute_force_repeated_word_spans(
    texts: Mapping[int, str | None], length: int
) -> dict:
    """Return each text's word spans that are covered by a repeated n-gram of `length` words."""
    tokenized = {
        key: tuple((text or "").encode().split()) for key, text in texts.items()
    }
    ngram_counts = Counter(
        words[i : i + length]
        for words in tokenized.values()
        for i in range(len(words) - length + 1)
    )
    result = {}
    for key, words in tokenized.items():
        duplicate_mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if ngram_counts[words[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        result[key] = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
    return result


def brute_force_passage_dedup(texts: Mapping[int, str | None], length: int) -> dict:
    """Remove repeated `length`-byte substrings and return each text's byte size, removed spans and remaining bytes."""
    encoded = {key: (text or "").encode() for key, text in texts.items()}
    ngram_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for key, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if ngram_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        remaining = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result[key] = (
            len(data),
            [{"start": run[0], "stop": run[-1] + 1} for run in runs],
            remaining,
        )
    return result
