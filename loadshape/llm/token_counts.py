"""Exact BPE token counts using vectorised, rank-ordered merges.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each step merges the lowest-ranked pair of
every pre-token at once. A pre-token with no mergeable pair is removed from the array, and the number of symbols it has
left is its token count.
"""

import heapq
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from loadshape.llm import arrays, frames, pieces

_NO_MERGE = np.iinfo(np.int32).max
# Vectorised merging is roughly quadratic in pre-token length, so pre-tokens longer than this many bytes use a heap.
_MAX_VECTORISED_LENGTH = 256
_SYMBOLS_PER_BATCH = 1 << 17


def with_token_counts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's full text, using a byte-level BPE ``tokenizers`` file.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Null or empty text counts as
    zero. Document ids are not used, so rows with null or duplicate ids are counted normally. An existing ``n_tokens``
    column is replaced, and empty input produces empty output. Does not shuffle.
    """
    definition = pieces.read_tokenizer_definition(tokenizer_file)
    if not pieces.is_plain_byte_level_bpe(definition):
        raise ValueError(
            "tokens can be counted only for a plain byte-level BPE tokenizer"
        )
    get_counter = pieces.broadcast_tokenizer(
        docs.sparkSession, definition, TokenCounter
    )
    return docs.withColumn(
        "n_tokens",
        frames.map_texts(lambda texts: pa.array(get_counter().count(texts)), "long"),
    )


class MergeTable:
    """Maps symbol pairs to BPE merge ranks, and ranks to merged symbols."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.symbol_of_byte = np.array(
            [vocabulary[char] for char in _bytes_to_unicode()], np.int32
        )
        self.product = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self.rank_of_pair = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        # Mirror the mapping in a sparse open-addressing table for vectorised lookups, with overflow slots at the end.
        keys = np.array(
            [left << 32 | right for left, right in self.rank_of_pair], np.int64
        )
        self._bits = len(keys).bit_length() + 3
        self._keys = np.full((1 << self._bits) + len(keys) + 1, -1)
        self._ranks = np.full(len(self._keys), _NO_MERGE, np.int32)
        order = np.argsort(self._slots(keys), kind="stable")
        slots = np.maximum.accumulate(
            self._slots(keys)[order] - np.arange(len(keys))
        ) + np.arange(len(keys))
        self._keys[slots], self._ranks[slots] = (
            keys[order],
            np.array([*self.rank_of_pair.values()], np.int32)[order],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        pending_idx = np.arange(len(keys))
        while len(pending_idx):
            stored_keys = self._keys[slots[pending_idx]]
            pending_idx = pending_idx[
                (stored_keys != keys[pending_idx]) & (stored_keys >= 0)
            ]
            slots[pending_idx] += 1
        return self._ranks[slots]


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    visible_bytes = {
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    }
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in visible_bytes else next(fallback_code_points))
        for byte in range(256)
    ]


def count_tokens_vectorised(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the BPE token count of each sequence concatenated in ``symbols``. Sequences must be non-empty."""
    counts = lengths.copy()
    active_idx = np.arange(len(lengths))
    symbols = symbols.copy()
    is_last = np.zeros(len(symbols), bool)
    is_last[np.cumsum(lengths) - 1] = True
    ranks = np.where(is_last, _NO_MERGE, table.ranks(symbols, np.roll(symbols, -1)))
    while len(active_idx):
        sizes = counts[active_idx]
        # Pack rank (high 32 bits) and position (low 32 bits) to find each sequence's leftmost lowest rank in one pass.
        best_pairs = np.minimum.reduceat(
            ranks.astype(np.int64) << 32 | np.arange(len(ranks)),
            arrays.lengths_to_offsets(sizes)[:-1],
        )
        can_merge = best_pairs >> 32 != _NO_MERGE
        merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
        symbols[merge_idx], is_last[merge_idx], ranks[merge_idx] = (
            table.product[ranks[merge_idx]],
            is_last[merge_idx + 1],
            _NO_MERGE,
        )
        idx_with_next = merge_idx[~is_last[merge_idx]]
        idx_with_prev = merge_idx[~is_last[merge_idx - 1]]
        ranks[idx_with_next] = table.ranks(
            symbols[idx_with_next], symbols[idx_with_next + 2]
        )
        ranks[idx_with_prev - 1] = table.ranks(
            symbols[idx_with_prev - 1], symbols[idx_with_prev]
        )
        keep_mask = np.repeat(can_merge, sizes)
        keep_mask[merge_idx + 1] = False
        keep_idx = np.flatnonzero(keep_mask)
        symbols = symbols[keep_idx]
        ranks = ranks[keep_idx]
        is_last = is_last[keep_idx]
        active_idx = active_idx[can_merge]
        counts[active_idx] -= 1
    return counts


def count_tokens_with_heap(table: MergeTable, symbols: list[int]) -> int:
    """Return the BPE token count of a single long sequence in ``O(n log n)`` time."""
    n_tokens, symbols = len(symbols), [*symbols, -1]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols)))
    heap: list[tuple[int, int]] = []

    def get_rank(idx: int) -> int | None:
        return (
            table.rank_of_pair.get((symbols[idx], symbols[next_idx[idx]]))
            if idx >= 0
            else None
        )

    def push_pair(idx: int) -> None:
        if (rank := get_rank(idx)) is not None:
            heapq.heappush(heap, (rank, idx))

    for position in range(n_tokens):
        push_pair(position)
    while heap:
        queued_rank, position = heapq.heappop(heap)
        if queued_rank == get_rank(position):
            right_idx = next_idx[position]
            symbols[position], symbols[right_idx] = int(table.product[queued_rank]), -1
            next_idx[position], prev_idx[next_idx[right_idx]] = (
                next_idx[right_idx],
                position,
            )
            n_tokens -= 1
            push_pair(position)
            push_pair(prev_idx[position])
    return n_tokens


class TokenCounter:
    """Counts tokens on a single worker, using the ``tokenizers`` library only for pre-tokenization."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._table = MergeTable(config["model"])
        self._splitter = ByteLevel(add_prefix_space=False)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._memory = pieces.PieceCache(pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        counts, offsets = self._memory.apply(self._count_pieces, texts)
        return arrays.row_sums(counts.to_numpy(), offsets)

    def _count_pieces(self, distinct_pieces: pa.Array) -> pa.Array:
        data, piece_offsets = arrays.strings_to_bytes(distinct_pieces)
        lengths, is_special = self._pre_tokens(distinct_pieces)
        symbols = self._table.symbol_of_byte[data]
        offsets = arrays.lengths_to_offsets(lengths)
        counts = np.ones(len(lengths), np.int64)
        short_idx = np.flatnonzero(~is_special & (lengths <= _MAX_VECTORISED_LENGTH))
        for chunk in arrays.chunk_slices(lengths[short_idx], _SYMBOLS_PER_BATCH):
            batch_idx = short_idx[chunk]
            batch_symbols = symbols[
                arrays.concat_ranges(offsets[batch_idx], lengths[batch_idx])
            ]
            counts[batch_idx] = count_tokens_vectorised(
                self._table, batch_symbols, lengths[batch_idx]
            )
        for long_idx in np.flatnonzero(
            ~is_special & (lengths > _MAX_VECTORISED_LENGTH)
        ):
            counts[long_idx] = count_tokens_with_heap(
                self._table, symbols[offsets[long_idx] : offsets[long_idx + 1]].tolist()
            )
        return pa.array(
            arrays.row_sums(counts, np.searchsorted(offsets, piece_offsets))
        )

    def _pre_tokens(self, distinct_pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte length of each pre-token and a mask of the special tokens."""
        lengths, special_idx = [], []
        for text in pieces.coalesce_pieces(distinct_pieces):
            for index, segment in enumerate(self._special.split(text)):
                if index % 2:
                    special_idx.append(len(lengths))
                    lengths.append(len(segment.encode()))
                else:
                    lengths += [
                        len(pre_token)
                        for pre_token, _ in self._splitter.pre_tokenize_str(segment)
                    ]
        return np.array(lengths, np.int64), np.isin(
            np.arange(len(lengths)), special_idx
        )
