import json
import os
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadshape.llm import grammar, pieces, queries, token_counts, token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    read_document_texts,
    make_documents_with_ids,
)

TRICKY_FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1f"]
TRICKY_FRAGMENTS += ["'s", "'", "a", "aa", "the", "é", "à", "7", "!", "<|endoftext|>"]
tricky_texts = st.lists(
    st.lists(st.sampled_from(TRICKY_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    min_size=1,
)
repeated_phrases = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=6), st.integers(1, 40))
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(pieces.read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def workers():
    definition = pieces.read_tokenizer_definition()
    return token_counts.TokenCounter(definition), token_files.TokenEncoder(definition)


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(max_examples=300, deadline=None, database=None)
@given(tricky_texts)
def test_piecewise_tokenization_matches_reference_tokenizer(encode, workers, texts):
    counter, encoder = workers
    expected = [encode(text) for text in texts]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == expected
    assert counter.count(pa.array(texts)).tolist() == [
        len(doc_tokens) for doc_tokens in expected
    ]


def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, encode):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, EDGE_CASE_TEXTS[3])]
    actual = token_counts.with_token_counts(
        make_documents_with_ids(spark, rows).withColumn("n_tokens", F.lit("mine"))
    ).collect()
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == [len(encode(row.text)) for row in actual]
    assert token_counts.with_token_counts(make_documents(spark, [])).isEmpty()


def test_invalid_utf8_is_counted_as_replacement_character(spark, encode):
    # Intentionally invalid UTF-8.
    docs_df = spark.range(1).select(
        F.lit(b"bad \xff byte").cast("string").alias("text")
    )
    assert token_counts.with_token_counts(docs_df).select("n_tokens").head()[0] == len(
        encode("bad � byte")
    )


def test_token_count_query_covers_all_documents(spark, tables, encode):
    sizes = [
        (len((text or "").encode()), len(encode(text)))
        for text in read_document_texts(tables)
    ]
    expected = [
        (doc_id, n_bytes, n_tokens, n_tokens > 512)
        for doc_id, (n_bytes, n_tokens) in enumerate(sizes)
    ]
    assert (
        collect_sorted_by_id(queries.document_token_counts(spark, tables)) == expected
    )


def test_token_counting_rejects_unsupported_tokenizer(spark, tmp_path):
    tokenizer_path = tmp_path / "lowering.json"
    tokenizer_path.write_text(
        json.dumps(
            json.loads(pieces.read_tokenizer_definition())
            | {"normalizer": {"type": "Lowercase"}}
        )
    )
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.with_token_counts(
            make_documents(spark, ["a"]), str(tokenizer_path)
        )


@settings(max_examples=200, deadline=None, database=None)
@given(repeated_phrases, st.integers(0, 400), st.integers(0, 400))
def test_grammar_decodes_arbitrary_token_ranges(repeats, start, stop):
    ids = np.array(
        [
            token * 1_000_000_007
            for phrase, count in repeats
            for token in phrase * count
        ],
        np.uint32,
    )
    deserialized = grammar.Grammar.from_fields(grammar.compress(ids).to_fields())
    assert deserialized.decode().tolist() == ids.tolist()
    assert deserialized.decode(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("n_distinct", [1, 500, 65_530, 65_536, 70_000])
def test_grammar_round_trips_at_uint16_symbol_boundary(n_distinct):
    ids = np.resize(
        np.random.default_rng(0).permutation(n_distinct).astype(np.uint32), 420_000
    )
    assert (
        grammar.Grammar.from_fields(grammar.compress(ids).to_fields()).decode() == ids
    ).all()


def test_grammar_compression_builds_nested_rules():
    ids = np.tile(
        np.random.default_rng(0).integers(0, 50_000, 200).astype(np.uint32), 500
    )
    compressed = grammar.compress(ids)
    assert compressed.rule_lengths.max() >= 200
    assert sum(map(len, compressed.to_fields().values())) < len(ids) / 20


def test_token_files_round_trip_edge_cases_in_doc_id_order(spark, encode, folder):
    rows = [(5 - doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = make_documents_with_ids(
        spark, [*rows, *rows[:4], (None, "no id"), (2, "another")]
    ).withColumn("part", F.lit("mine"))
    token_files.write(docs_df, folder, end_id=7)
    expected = [(doc_id, [*encode(text), 7]) for doc_id, text in reversed(rows)]
    actual = collect_sorted_by_id(token_files.read_documents(spark, folder))
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(ids) for _, ids in expected[:-1]),
    ]


def test_random_access_to_documents_and_token_ranges_across_shards(
    spark, encode, folder, uncoalesced
):
    texts = [" ".join(random_words(seed % 7, 150)) for seed in range(80)]
    token_files.write(make_documents(spark, texts), folder, end_id=2, shard_bytes=4_000)
    shards_df = spark.read.parquet(f"{folder}/shards")
    assert shards_df.count() > shards_df.select("part").distinct().count() > 1

    all_tokens = [token for text in texts for token in (*encode(text), 2)]
    range_rows = collect_sorted_by_id(
        token_files.read_range(spark, folder, 1_234, 9_876)
    )
    assert range_rows[0].start == 1_234
    assert [
        token for row in range_rows for token in unpack_token_ids(row.ids)
    ] == all_tokens[1_234:9_876]
    doc_rows = collect_sorted_by_id(
        token_files.read_documents(spark, folder, [41, 3, 999])
    )
    assert [row.doc_id for row in doc_rows] == [3, 41]
    assert all(
        unpack_token_ids(row.ids) == all_tokens[row.start : row.start + row.n_tokens]
        for row in doc_rows
    )


def test_other_tokenizers_fall_back_to_full_text_encoding(spark, folder):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write(
        make_documents(spark, ["Some  WORDS here"]), folder, 0, tokenizer_path
    )
    expected = (
        Tokenizer.from_file(tokenizer_path)
        .encode("Some  WORDS here", add_special_tokens=False)
        .ids
    )
    assert unpack_token_ids(token_files.read_documents(spark, folder).head().ids) == [
        *expected,
        0,
    ]


def test_empty_input_writes_no_documents(spark, folder):
    token_files.write(make_documents(spark, []), folder, end_id=2)
    assert token_files.read_documents(spark, folder).isEmpty()


def test_stored_token_ids_query_reports_offsets_and_checksums(spark, tables, encode):
    encoded = [[*encode(text), 2] for text in read_document_texts(tables)]
    offsets = [0, *accumulate(map(len, encoded))]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded]
    expected = [
        (k, offsets[k], len(ids), checksums[k]) for k, ids in enumerate(encoded)
    ]
    assert collect_sorted_by_id(queries.stored_token_ids(spark, tables)) == expected
