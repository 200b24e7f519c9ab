"""Variable-capacity best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum length. The pieces are hash-partitioned into pools of a fixed target
size, each a representative sample of the corpus, and every pool is packed independently using best-fit decreasing:

1. Place each piece in the open sequence, of any length, with the least free space that still fits it.
2. If none fits, open a sequence of the length with the lowest cost per token, given the tokens left to pack.
3. Finally, shrink each sequence to the cheapest length that holds its contents.
"""

import bisect
import math
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm import arrays, frames
from loadshape.llm.token_counts import with_token_counts

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
POOL_PIECES = 20_000

_PLACEMENTS_SCHEMA = "doc_id long, piece_start long, n_tokens long, sequence_id long, capacity long, offset long"


def training_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    attention_parity: float = 65_536,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in token equivalents.

    The cost is the token count plus a fixed ``overhead`` and a quadratic attention term, which equals the linear term
    at ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    tokenizer_file: str | None = None,
    pieces_per_pool: int = POOL_PIECES,
) -> DataFrame:
    """Count the tokens of each full text, add one EOS token and :func:`pack` the results.

    A null or empty text occupies one token. Null ids are dropped, and a duplicate id is packed once, using the text
    that sorts last. Other columns are ignored, and empty input produces no sequences.
    """
    token_counts = with_token_counts(
        frames.deduplicate_by_id(frames.select_id_and_text(docs)), tokenizer_file
    )
    return pack(
        token_counts.select("doc_id", (F.col("n_tokens") + 1).alias("n_tokens")),
        costs,
        pieces_per_pool,
    )


def pack(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    pieces_per_pool: int = POOL_PIECES,
) -> DataFrame:
    """Pack the ``n_tokens`` of each distinct ``doc_id`` into sequences. ``costs`` maps allowed lengths to their costs.

    Returns one row per piece: the document's ``n_tokens`` tokens from ``piece_start`` are placed at ``offset`` in
    sequence ``sequence_id``, whose length is ``capacity``. Sequence ids are not consecutive. Null or zero lengths
    produce no pieces. Ties in size are broken by id, so the result does not depend on input partitioning.
    """
    costs = dict(sorted((costs or training_costs()).items()))
    if min(costs) < 1:
        raise ValueError("sequence lengths must be positive")
    max_length = max(costs)
    doc_length = F.col("n_tokens").cast("long")
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), doc_length - 1, F.lit(max_length))
    )
    split_docs = doc_lengths.filter(doc_length > 0).select(
        F.col("doc_id").cast("long"), starts.alias("piece_start"), "n_tokens"
    )
    pieces = frames.materialize(
        split_docs.withColumn(
            "n_tokens", F.least(doc_length - F.col("piece_start"), F.lit(max_length))
        ),
        "pieces",
    )
    n_pools = max(1, math.ceil(pieces.count() / pieces_per_pool))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [
                ("n_tokens", "descending"),
                ("doc_id", "ascending"),
                ("piece_start", "ascending"),
            ]
        )
        sequence_ids, offsets, capacities = pack_best_fit(
            pool["n_tokens"].to_numpy(), costs
        )
        sequence_cols = {
            "sequence_id": sequence_ids * n_pools + pool["pool"].to_numpy(),
            "capacity": capacities[sequence_ids],
        }
        return pa.table(
            {
                **{name: pool[name] for name in pool.column_names[:3]},
                **sequence_cols,
                "offset": offsets,
            }
        )

    pooled = pieces.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "piece_start"), F.lit(n_pools))
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)


def pack_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces in the given order. Return each piece's sequence id and offset, and each sequence's final length."""
    # Open sequences keyed by free space, and the distinct free space values in ascending order.
    open_sequences: dict[int, list[int]] = {}
    free_sizes: list[int] = []
    used_tokens, sequence_ids, offsets = [], [], []
    remaining_tokens = sizes.sum() - arrays.lengths_to_offsets(sizes)[:-1]
    for size, n_remaining in zip(
        sizes.tolist(), remaining_tokens.tolist(), strict=True
    ):
        best_fit_idx = bisect.bisect_left(free_sizes, size)
        if best_fit_idx < len(free_sizes):
            free_space = free_sizes[best_fit_idx]
            sequence_id = open_sequences[free_space].pop()
            if not open_sequences[free_space]:
                del open_sequences[free_space], free_sizes[best_fit_idx]
        else:
            _, free_space = min(
                (cost / min(length, n_remaining), length)
                for length, cost in costs.items()
                if length >= size
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if new_free_space := free_space - size:
            if new_free_space not in open_sequences:
                bisect.insort(free_sizes, new_free_space)
            open_sequences.setdefault(new_free_space, []).append(sequence_id)
    capacities = [
        min((cost, length) for length, cost in costs.items() if length >= used)[1]
        for used in used_tokens
    ]
    return (
        np.array(sequence_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(capacities, np.int64),
    )
