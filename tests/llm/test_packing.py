import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.llm import packing, queries
from loadshape.runtime import create_small_df
from tests.llm.support import make_documents_with_ids


def reference_packing(sizes, costs):
    """Return each sequence's token count and final capacity, using a brute-force best-fit search for every chunk."""
    sequences = []
    for index, size in enumerate(sizes):
        candidates = [sequence for sequence in sequences if sequence["room"] >= size]
        if not candidates:
            allowed_lengths = [length for length in sorted(costs) if length >= size]
            capacity = min(
                allowed_lengths,
                key=lambda length: costs[length] / min(length, sum(sizes[index:])),
            )
            sequences += (
                candidates := [{"room": capacity, "fill": 0, "touched": index}]
            )
        best = min(
            candidates, key=lambda sequence: (sequence["room"], -sequence["touched"])
        )
        best.update(room=best["room"] - size, fill=best["fill"] + size, touched=index)
    return [
        (s["fill"], min((n for n in sorted(costs) if n >= s["fill"]), key=costs.get))
        for s in sequences
    ]


def assert_valid_packing(placements, lengths):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in placements:
        by_document[row.doc_id].append((row.piece_start, row.n_tokens))
        by_sequence[row.sequence_id].append((row.offset, row.n_tokens))
        assert row.offset + row.n_tokens <= row.capacity
    for spans in (*by_document.values(), *by_sequence.values()):
        starts, sizes = zip(*sorted(spans), strict=True)
        assert list(starts) == [0, *accumulate(sizes[:-1])]
    assert {
        doc_id: sum(size for _, size in doc_spans)
        for doc_id, doc_spans in by_document.items()
    } == lengths
    assert len({(row.sequence_id, row.capacity) for row in placements}) == len(
        by_sequence
    )


@pytest.mark.parametrize(
    "costs",
    [{16: 20, 32: 33, 64: 70}, {16: 16, 64: 40}, {64: 1}, {10: 50, 40: 30, 64: 90}],
)
def test_best_fit_matches_brute_force(costs):
    sizes = sorted(
        random.Random(0).choices(range(1, 65), weights=range(64, 0, -1), k=400),
        reverse=True,
    )
    sequence_ids, _, capacities = packing.pack_best_fit(np.array(sizes), costs)
    assert list(
        zip(np.bincount(sequence_ids, sizes), capacities, strict=True)
    ) == reference_packing(sizes, costs)


def test_best_fit_selects_cheapest_capacity_then_downsizes():
    sequence_ids, offsets, capacities = packing.pack_best_fit(
        np.array([6, 6, 6, 4]), {6: 7, 10: 10}
    )
    assert (sequence_ids.tolist(), offsets.tolist(), capacities.tolist()) == (
        [0, 1, 2, 2],
        [0, 0, 0, 6],
        [6, 6, 10],
    )


def test_mixed_sequence_lengths_cost_less_than_max_length_only():
    sizes = np.sort(
        np.random.default_rng(0).lognormal(6.5, 1, 5000).astype(int).clip(1, 8192)
    )[::-1]
    costs = packing.training_costs()
    mixed_cost, max_length_cost = (
        sum(map(costs.get, packing.pack_best_fit(sizes, cost_table)[2]))
        for cost_table in (costs, {8192: 1})
    )
    assert mixed_cost < 0.97 * max_length_cost


def test_multi_pool_packing_places_each_token_once_regardless_of_partitioning(
    spark, uncoalesced
):
    rng = random.Random(1)
    lengths = {
        doc_id: 40 if doc_id % 3 == 0 else rng.randint(1, 300) for doc_id in range(3000)
    }
    lengths_df = create_small_df(
        spark, [*lengths.items(), (5000, None), (5001, 0)], "doc_id long, n_tokens int"
    )
    first, second = (
        sorted(
            packing.pack(lengths_df.repartition(n), {64: 66, 128: 129}, 500).collect()
        )
        for n in (1, 7)
    )
    assert first == second
    assert_valid_packing(first, lengths)
    assert all(
        row.n_tokens == lengths[row.doc_id]
        for row in first
        if lengths[row.doc_id] <= 128
    )
    assert sum(lengths.values()) > 0.98 * sum(
        {row.sequence_id: row.capacity for row in first}.values()
    )


def test_pack_documents_handles_edge_cases(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "a b"),
        (2, "a b"),
        (2, "a"),
        (None, "a"),
        (3, " a" * 20_000),
    ]
    docs_df = make_documents_with_ids(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("n_tokens", "pool", "offset")}
    )
    assert_valid_packing(
        packing.pack_documents(docs_df).collect(), {0: 1, 1: 1, 2: 3, 3: 20_001}
    )
    assert packing.pack_documents(docs_df.limit(0)).isEmpty()


def test_packing_query_packs_all_tokens_of_every_document(spark, tables):
    lengths = {
        row.doc_id: row.n_tokens + 1
        for row in queries.document_token_counts(spark, tables).collect()
    }
    assert_valid_packing(queries.packed_sequences(spark, tables).collect(), lengths)
