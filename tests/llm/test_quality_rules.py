import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadshape.llm import queries, quality_rules
from loadshape.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    read_document_texts,
    make_documents_with_ids,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            k + offset
            for k, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def collect_quality_metrics(evaluated_df):
    return [
        tuple(row[1:])
        for row in collect_sorted_by_id(
            evaluated_df.select("doc_id", *quality_rules.REPORTED_COUNTS, "base_failed")
        )
    ]


@pytest.fixture(scope="module")
def model(spark, tables):
    labels_df = queries.read_table(spark, tables, "labels").filter("doc_id % 4 != 0")
    return quality_rules.train(
        queries.read_table(spark, tables, "documents"), labels_df
    )


def test_metrics_match_reference_on_edge_cases_and_at_thresholds(spark, model):
    phrase = random_words("phrase", 5)
    boundary_cases = [
        random_words(0, 9),
        random_words(0, 10),
        phrase + random_words(1, 40) + phrase,
        phrase + random_words(1, 39) + phrase,
    ]
    texts = [*EDGE_CASE_TEXTS, "#*$%&|<> @!", *map(" ".join, boundary_cases)]
    actual = collect_quality_metrics(
        quality_rules.evaluate_quality(make_documents(spark, texts), model)
    )
    assert actual == [reference_quality_metrics(text) for text in texts]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_quality_query_covers_all_documents_and_rejects_base_rule_failures(
    spark, tables
):
    evaluated_df = queries.quality_verdicts(spark, tables)
    assert collect_quality_metrics(evaluated_df) == [
        reference_quality_metrics(text) for text in read_document_texts(tables)
    ]
    assert evaluated_df.filter("kept AND base_failed").isEmpty()


def test_model_is_accurate_on_held_out_labels(spark, tables, model):
    held_out_df = queries.read_table(spark, tables, "labels").filter("doc_id % 4 = 0")
    evaluated_df = quality_rules.evaluate_quality(
        queries.read_table(spark, tables, "documents"), model
    ).join(held_out_df, "doc_id")
    eligible_df = evaluated_df.filter(F.col("n_words") >= quality_rules.MIN_WORDS)
    assert (
        eligible_df.agg(
            F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))
        ).head()[0]
        >= 0.9
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(
    spark, tables, model
):
    passing_text = next(
        row.text
        for row in quality_rules.filter_by_quality(
            queries.read_table(spark, tables, "documents"), model
        ).take(1)
    )
    docs_df = make_documents_with_ids(
        spark, [(None, passing_text), (1, passing_text), (1, passing_text), (2, None)]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("kept", "score", "n_words", "row", "a.b")}
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(quality_rules.evaluate_quality(docs_df, model))
    ] == [True, True, False, True]
    assert collect_sorted_by_id(
        quality_rules.filter_by_quality(docs_df, model)
    ) == collect_sorted_by_id(docs_df.filter("text IS NOT NULL"))
    assert quality_rules.evaluate_quality(docs_df.limit(0), model).isEmpty()


def test_falls_back_to_base_rules_without_usable_labels(spark):
    docs_df = make_documents(spark, [random_words(0, 50), random_words(1, 3)])
    labels_df = create_small_df(
        spark, [(None, 0), (0, None), (77, 0)], "doc_id long, quality int"
    )
    assert [
        row.kept
        for row in collect_sorted_by_id(
            quality_rules.evaluate_quality(
                docs_df, quality_rules.train(docs_df, labels_df)
            )
        )
    ] == [True, False]
