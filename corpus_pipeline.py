"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes the SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves its input columns. Texts are never truncated, and empty input produces empty output. Each stage documents
how it handles nulls and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from loadshape.llm import (
    decontamination,
    frames,
    near_duplicates,
    packing,
    pii,
    pii_examples,
    quality_rules,
)
from loadshape.llm.queries import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules trained on the labelled documents. Null and empty texts are dropped.

    Rows are evaluated independently on their text, so null and duplicate ids are retained.
    """
    model = quality_rules.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality_rules.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row per cluster (lowest id). Drops null ids."""
    return near_duplicates.deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap a benchmark item, regardless of id. Null and empty texts are always retained."""
    return decontamination.filter_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are retained, and null texts stay null."""
    return pii.redact(
        docs, pii.train(pii_examples.generate_examples(spark)), length_column="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens, plus an EOS token, into training sequences. Returns one row per document segment.

    A null or empty text yields only the EOS token. Duplicate ids are packed once, and null ids are dropped.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = frames.materialize(stage(spark, docs, sf_dir), name)
    return docs
