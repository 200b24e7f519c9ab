"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from loadshape.llm import pii, pii_examples, queries, spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    read_document_texts,
    make_documents_with_ids,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(pii_examples.generate_examples(spark))


def redact_texts(spark, model, texts):
    return [
        row.text
        for row in collect_sorted_by_id(pii.redact(make_documents(spark, texts), model))
    ]


def test_base_spans_match_reference_regexes(spark, model):
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "x@y.z",
        "_",
        "+",
        "+1",
        "-",
        " ",
        "(",
        "1",
        "007",
        "255",
        "256",
        "1.2.3.4",
    ]
    fragments += [
        "🙂",
        "\n",
        "4111111111111111",
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    actual = collect_sorted_by_id(pii.with_spans(make_documents(spark, texts), model))
    assert [[span[:3] for span in row.spans if span.is_base] for row in actual] == [
        reference_spans(text) for text in texts
    ]


def test_context_distinguishes_pii_from_lookalikes(spark, model):
    pii_cases = [
        ("Please call me on {} tonight.", "2025550147", "PHONE"),
        ("The shop is on {} most days.", "(202) 555-0147", "PHONE"),
        ("Ask {} about it.", "jane.roe [at] example [dot] org", "EMAIL"),
        ('api_key = "{}"', "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "SECRET"),
        ("She was born on {} in Leeds.", "1984-03-27", "BIRTH_DATE"),
        ("He wrote {} on the form.", "078-05-1120", "NATIONAL_ID"),
        ("It was paid with {} yesterday.", "4111 1111 1111 1112", "CARD"),
        ("Pay to {} by Friday.", "DE89 3704 0044 0532 0130 00", "IBAN"),
        ("A request from {} was refused.", "2001:db8::8a2e:370:7334", "IP"),
        ("Ask {} about it.", "Jane At Example Dot Org", "EMAIL"),
        ("They moved to {} in May.", "14 Old Orchard Road", "ADDRESS"),
        ("Elle habite {} depuis mai.", "12 rue des Tilleuls", "ADDRESS"),
        ("Vive en {} desde mayo.", "Calle del Olmo, 7", "ADDRESS"),
        ("Sie wohnt in der {} seit Mai.", "Lindenstraße 23a", "ADDRESS"),
    ]
    non_pii_texts = [
        "Your order number is 2025550147 and ships today.",
        "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b last week.",
        "The treaty was signed on 1984-03-27 in Rome.",
        "Tracking no. 4111111111111112 has left the depot.",
        "Some 300 people lined the road, and 12 Red Lanterns hung over the street.",
        "The war of 1939-1945 cost 12 500 000 EUR a day, see ISBN 978-3-16-148410-1.",
        "Licensed under the Apache License, Version 2.0. We meet at 12:30:45 at the café.",
    ]
    actual = redact_texts(
        spark,
        model,
        [template.format(value) for template, value, _ in pii_cases] + non_pii_texts,
    )
    assert (
        actual
        == [template.format(f"[{kind}]") for template, _, kind in pii_cases]
        + non_pii_texts
    )


def test_model_has_high_precision_and_recall_on_held_out_examples(spark, model):
    held_out_df = (
        pii_examples.generate_examples(spark, 14_000)
        .offset(12_000)
        .withColumnRenamed("spans", "truth")
    )
    predictions_df = pii.with_spans(held_out_df, model).filter(
        "NOT exists(spans, span -> span.is_base)"
    )
    recall, precision = predictions_df.selectExpr(
        "avg(int(size(spans) > 0)) FILTER (WHERE size(truth) > 0)",
        "avg(int(size(truth) > 0)) FILTER (WHERE size(spans) > 0)",
    ).head()
    assert min(recall, precision) > 0.97


def test_replace_merges_overlapping_spans_and_preserves_other_text(spark):
    spans_col = F.expr("array(('x', 7, 9), ('x', 1, 4), ('x', 2, 3), ('x', 3, 5))")
    spans_col = spans_col.cast("array<struct<kind: string, start: int, end: int>>")
    assert (
        spark.range(1)
        .select(spans.replace(F.lit("🙂abcd\ufeffé78🙂"), spans_col))
        .head()[0]
        == "🙂[X]\ufeffé[X]🙂"
    )


def test_redacts_text_with_many_spans(spark, model):
    assert redact_texts(spark, model, ["é a@b.example 10.0.0.1 " * 10_000]) == [
        "é [EMAIL] [IP] " * 10_000
    ]


def test_handles_nulls_duplicates_and_column_name_collisions(spark, model):
    docs_df = make_documents_with_ids(
        spark,
        [
            (1, "a@b.example"),
            (1, "a@b.example"),
            (2, None),
            (3, ""),
            (None, "10.0.0.1!"),
        ],
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("spans", "row", "found", "candidate")}
    )
    expected = [(1, "[EMAIL]"), (1, "[EMAIL]"), (2, None), (3, ""), (None, "[IP]!")]
    assert collect_sorted_by_id(pii.redact(docs_df, model)) == [
        (*row, *["mine"] * 4) for row in expected
    ]
    assert [
        len(row.spans) for row in collect_sorted_by_id(pii.with_spans(docs_df, model))
    ] == [1, 1, 0, 0, 1]
    assert pii.redact(docs_df.limit(0), model).isEmpty()


def test_pii_query_reports_base_spans_without_python_udfs_or_shuffle(spark, tables):
    result_df = queries.personal_data(spark, tables)
    for row, text in zip(
        collect_sorted_by_id(result_df), read_document_texts(tables), strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert row.spans == "" or re.search("[0-9@]", text)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
