import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadshape.llm import components, frames, near_duplicates, queries
from loadshape.llm.near_duplicates import SimilarityConfig
from loadshape.llm.shingles import ShingleSets
from loadshape.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_words,
    random_words,
    read_document_texts,
    make_documents_with_ids,
    split_words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_connected_components(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def reference_duplicate_groups(texts, min_percent):
    word_lists = [
        split_words((text or "").translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ]
    shingle_sets = [
        {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= min_percent * (len(a) + len(b) - len(a & b))
    ]
    return [
        (k, len(shingle_sets[k]), root, k == root)
        for k, root in enumerate(
            reference_connected_components(len(shingle_sets), edges)
        )
    ]


@pytest.mark.parametrize("n_words", [3, 12, 100, 3000])
def test_minhash_estimates_jaccard_similarity_at_any_sparsity(n_words):
    n_shared = 2 * n_words // 3
    texts = [
        " ".join(
            f"{k // 2}-{w}" if w < n_shared else f"{k}:{w}" for w in range(n_words)
        )
        for k in range(200)
    ]
    signatures = ShingleSets(pa.array(texts), 1).signatures(180)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        n_shared / (2 * n_words - n_shared), abs=0.02
    )
    assert (signatures[:2] == ShingleSets(pa.array(texts[:2]), 1).signatures(180)).all()


def test_pairs_at_similarity_threshold_share_an_lsh_bucket():
    config = SimilarityConfig(min_percent=85)
    originals = [
        [f"{k}-{w}" for w in range(20 * (1 + k % 12) + 4)] for k in range(3000)
    ]
    texts = [
        " ".join(words[start:])
        for words in originals
        for start in (0, 3 * (len(words) - 4) // 20)
    ]
    buckets = ShingleSets(pa.array(texts), 5).buckets(config.n_bands, config.band_width)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_groups_match_brute_force_when_star_edges_are_insufficient(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    base_words = random_words("base", 200)
    chain_words = random_words("road", 700)
    shared_prefix = random_words("notice", 80)
    variants = [
        replace_words(base_words, rng.sample(range(5, 200, 18), rng.randint(3, 4)), 0)
        for _ in range(45)
    ]
    variants += [
        replace_words(base_words, rng.sample(range(200), rng.randint(1, 4)), k)
        for k in range(1, 60)
    ]
    chain = [chain_words[k : k + 150] for k in range(0, 500, 9)]
    boilerplate = [shared_prefix + random_words(k // 2, 25 + k % 2) for k in range(40)]
    at_threshold = [
        random_words("edge", 104),
        random_words("edge", 89),
        random_words("edge", 104)[16:],
    ]
    texts = [
        *map(" ".join, variants + chain + boilerplate + at_threshold + [chain[3]] * 30)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "ONE", "É", "é"]
    rng.shuffle(texts)
    groups_df = near_duplicates.find_duplicate_groups(
        make_documents(spark, texts),
        SimilarityConfig(min_percent=85, block_shingles=2_500),
    )
    assert collect_sorted_by_id(groups_df) == reference_duplicate_groups(texts, 85)


def test_near_duplicate_query_matches_brute_force(spark, tables):
    assert collect_sorted_by_id(
        queries.near_duplicate_groups(spark, tables)
    ) == reference_duplicate_groups(read_document_texts(tables), 85)


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_words(0, 100)
    rows = [
        (None, words),
        (-4, words),
        (-4, words),
        (2, words[1:]),
        (3, None),
        (5, None),
        (6, "a"),
        (6, "b"),
    ]
    docs_df = make_documents_with_ids(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("kept", "row", "component_id", "a.b")}
    )
    deduplicated_df = near_duplicates.deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_by_id(deduplicated_df) == [
        (*row, *["mine"] * 4)
        for row in [(-4, " ".join(words)), (3, None), (5, None), (6, "b")]
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.find_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark, uncoalesced):
    rng = np.random.default_rng(0)
    ids = rng.permutation(1500).tolist()
    edges = [
        *zip(ids[:299], ids[1:300], strict=True),
        *((ids[300], leaf) for leaf in ids[300:900]),
    ]
    edges += rng.choice(ids[900:], (400, 2)).tolist()
    components_df = components.connected_components(
        create_small_df(spark, edges, "a long, b long")
    )
    assert collect_sorted_by_id(components_df) == [
        (node, root)
        for node, root in enumerate(reference_connected_components(1500, edges))
        if root < node
    ]
