"""Helpers for building small test corpora. All text here is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from loadshape.runtime import create_small_df

_SYLLABLES = "ka lo mi ne su ta ri vo be da fu gé hi jo pa zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words\n\n",
    "it's we'll they've 'd 's",
    "naïve Ünïcödé 日本語のテキスト 🙂🙂 e\u0301 \ufeff",
    "no\u00a0break \u00a0 \u2003 x\u2003 y \u0085\n\u3000 z\u2028 \x1c \x00 \u180e \u200b .",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|><|endoftext|>\n<|endoftext",
    "line one\nline one\n\n \nline one\r\nLINE ONE\nline one",
    "x" * 50_000,
    " " * 3_000 + "far",
    "ab " * 20_000,
    "1234567890" * 2_000,
]


def random_words(seed: int | str, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: int | str
) -> list[str]:
    edit_positions = set(positions)
    return [
        f"edit{tag}x{position}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a multi-partition DataFrame of documents from texts or word lists, with sequential IDs from zero."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | list[str] | None]]
) -> DataFrame:
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return create_small_df(spark, text_rows, "doc_id long, text string").repartition(3)


def read_document_texts(tables_dir: str) -> list[str | None]:
    """Return the texts of the ``documents`` table, ordered by their zero-based IDs."""
    return (
        pq.read_table(f"{tables_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
