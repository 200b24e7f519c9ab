"""Queries that run each corpus operator on a full table with production settings.

Every query has the signature ``(spark, tables)``. ``tables`` is a directory with the Parquet tables ``documents``
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Constants ending in ``_SQL`` are DuckDB
reference queries used by the tests.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.llm import (
    cotraining,
    decontamination,
    near_duplicates,
    packing,
    passages,
    pii,
    pii_examples,
    quality_rules,
    token_counts,
    token_files,
    warc,
)
from loadshape.runtime import new_scratch_path

EOS_TOKEN_ID = 2
TOKEN_LIMIT = 512
# Placeholder: WARC requires a capture timestamp, but the pages table has none.
CAPTURE_TIME = dt.datetime(1970, 1, 1)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 tokens and return the position of each chunk."""
    return packing.pack_documents(read_table(spark, tables, "documents"))


def cotrained_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's content, metadata and combined quality probabilities, and whether it is kept."""
    features_df = cotraining.build_feature_views(read_table(spark, tables, "documents"))
    return (
        cotraining.CoTrainingConfig()
        .fit(features_df, read_table(spark, tables, "labels"))
        .score(features_df)
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisits, and read back the record metadata."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write(read_table(spark, tables, "pages"), output_dir, CAPTURE_TIME)
    return warc.read(spark, output_dir).drop("file", "header", "http_header", "payload")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write token ids to compressed shards, read them back, and return each document's position and checksum."""
    output_dir = new_scratch_path(spark, "token-ids")
    token_files.write(read_table(spark, tables, "documents"), output_dir, EOS_TOKEN_ID)
    decoded_df = token_files.read_documents(spark, output_dir)
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = token_counts.with_token_counts(read_table(spark, tables, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the fixed thresholds and the boosted-tree model."""
    docs = read_table(spark, tables, "documents")
    scored_df = quality_rules.evaluate_quality(
        docs, quality_rules.train(docs, read_table(spark, tables, "labels"))
    )
    return scored_df.select(
        "doc_id", *quality_rules.REPORTED_COUNTS, "base_failed", "kept", "score"
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), word AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrase AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM word WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats FROM phrase
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated_df = passages.remove_repeated_passages(
        read_table(spark, tables, "documents")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a group, linking documents whose five-word shingle sets are at least 85% similar."""
    return near_duplicates.find_duplicate_groups(
        read_table(spark, tables, "documents"),
        near_duplicates.SimilarityConfig(min_percent=85),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    spans_df = pii.with_spans(
        read_table(spark, tables, "documents"),
        pii.train(pii_examples.generate_examples(spark)),
    )
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, pii.BASE_PATTERNS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matching items and the largest fraction of an item found."""
    docs = read_table(spark, tables, "documents")
    return decontamination.flag_contaminated(
        docs,
        decontamination.find_overlaps(docs, read_table(spark, tables, "benchmark")),
    )
