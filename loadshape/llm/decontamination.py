"""Benchmark decontamination with spaced seeds, which detects test items in the corpus despite token substitutions.

A seed is the hash of a short run of tokens under a mask that ignores some positions. Benchmark seeds are matched
against corpus seeds, and each hit is verified by comparing the surrounding tokens. The masks guarantee no false
negatives: wherever the allowed substitutions fall in a window, at least one mask placement avoids them all.

The corpus has several seeds per token, far too many to shuffle, so the benchmark is broadcast in blocks of bounded
size instead. Each block requires one scan of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.llm import arrays, frames
from loadshape.llm.words import Words

BLOCK_BYTES = 8 << 20

_HITS_PER_PASS = 1 << 15
_ASCII_SEPARATORS = np.array(
    [byte < 0x80 and not chr(byte).isalnum() for byte in range(256)]
)
_OVERLAPS_SCHEMA = (
    "doc_id long, row_key long, item_id long, item_tokens long, shared_tokens long"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: ``window`` consecutive tokens of an item, with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. Items shorter than every mask are ignored, since
    they could match by chance. In ``masks``, 1 marks a position that is hashed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111011", "11000111011", "11011000111")

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position in _seed_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"these masks miss a window with substitutions at {substituted}"
                )


def _seed_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per overlapping pair of a ``docs`` row and a distinct benchmark item (``item_id``, ``text``).

    ``shared_tokens`` is how many of the item's ``item_tokens`` are covered by overlaps. Tokens are runs of letters and
    digits, compared case-insensitively. ``row_key`` distinguishes texts with a null or duplicate ``doc_id``. Null
    texts and empty tables produce no overlaps. Other columns are ignored.
    """
    keyed_docs = frames.select_id_and_text(docs).withColumn(
        "row_key", _null_safe_join_key()["row_key"]
    )
    return reduce(
        DataFrame.unionByName,
        [
            _scan_for_overlaps(keyed_docs, block, config)
            for block in _blocks(benchmark, block_bytes)
        ],
    )


def filter_uncontaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_overlaps` finds no overlap, preserving the input schema.

    The filter runs map-side and ignores ids, so no text is shuffled however many rows are contaminated. The result is
    materialized between benchmark blocks, so that a task holds only one block at a time.
    """

    def is_uncontaminated(block: Broadcast, texts: pa.Array) -> pa.Array:
        contaminated_idx, _, _ = _get_seed_index(block, config).overlaps(texts)
        return pa.array(np.bincount(contaminated_idx, minlength=len(texts)) == 0)

    for block_idx, block in enumerate(_blocks(benchmark, block_bytes)):
        remaining_docs = frames.materialize(docs, "partly-clean") if block_idx else docs
        docs = remaining_docs.filter(
            frames.map_texts(partial(is_uncontaminated, block), "boolean")
        )
    return docs


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching ``item_ids`` and largest matched fraction of an item."""
    overlap_stats = overlaps.groupBy(
        F.struct("doc_id", "row_key").alias("identity")
    ).agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.col("shared_tokens") / F.col("item_tokens")).alias("max_item_share"),
    )
    keyed_docs = docs.select("doc_id", _null_safe_join_key().alias("identity"))
    return frames.size_aware_join(
        keyed_docs,
        frames.materialize(overlap_stats, "contaminated"),
        ["identity"],
        "left",
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
        F.coalesce("max_item_share", F.lit(0.0)).alias("max_item_share"),
    )


def _null_safe_join_key() -> Column:
    """Build a join key that also matches null ids."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, frames.sanitize_text()).alias("row_key"),
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Hash-partition the distinct items into blocks of about ``block_bytes`` and broadcast each in turn."""
    items = benchmark.select(
        F.col("item_id").cast("long"), frames.sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).head()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            {"items": block_items.toArrow()}
        )


def _get_seed_index(block: Broadcast, config: OverlapConfig) -> "SeedIndex":
    """Return the block's seed index, built once per worker and cached for the lifetime of the broadcast."""
    state = block.value
    if "index" not in state:
        state["index"] = SeedIndex(state["items"]["text"].combine_chunks(), config)
    return state["index"]


def _scan_for_overlaps(
    docs: DataFrame, block: Broadcast, config: OverlapConfig
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _get_seed_index(block, config)
        item_ids = block.value["items"]["item_id"].combine_chunks()
        for batch in batches:
            for chunk in arrays.text_slices(batch["text"]):
                row_idx, item_idx, n_shared = index.overlaps(batch["text"][chunk])
                doc_cols = {
                    name: batch[name][chunk].take(row_idx)
                    for name in ("doc_id", "row_key")
                }
                item_cols = {
                    "item_id": item_ids.take(item_idx),
                    "item_tokens": np.diff(index.offsets)[item_idx],
                }
                yield pa.record_batch(
                    {**doc_cols, **item_cols, "shared_tokens": n_shared}
                )

    try:
        return frames.materialize(
            docs.mapInArrow(scan_batches, _OVERLAPS_SCHEMA), "overlaps"
        )
    finally:
        block.unpersist()


def _is_separator(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 bytes of separators: non-alphanumeric ASCII, U+0080 to U+00BF and U+2000 to U+207F."""
    is_separator = _ASCII_SEPARATORS[data]
    e2_starts = np.flatnonzero(data == 0xE2)
    for starts, length in (
        (np.flatnonzero(data == 0xC2), 2),
        (e2_starts[data[e2_starts + 1] <= 0x81], 3),
    ):
        is_separator[starts[:, None] + np.arange(length)] = True
    return is_separator


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offset into it."""
    words = Words(pc.utf8_lower(texts), _is_separator)
    return words.hashes(), words.offsets


def _seeds(tokens: np.ndarray, mask: str) -> np.ndarray:
    """Compute the seed at each token. Seeds that cross a text boundary are harmless, since every hit is verified."""
    seeds = np.full(max(len(tokens) - len(mask) + 1, 0), int(mask, 2), np.uint64)
    for position in _seed_positions(mask):
        seeds *= np.uint64(0xD6E8FEB86659FD93)
        seeds += tokens[position : position + len(seeds)]
    return seeds


class SeedIndex:
    """Sorted index of a benchmark block's seeds, with a bitmap prefilter that rejects most misses in one lookup."""

    def __init__(self, texts: pa.Array, config: OverlapConfig) -> None:
        self.overlap = config
        self.tokens, self.offsets = _hash_tokens(texts)
        seeds_by_mask = [_seeds(self.tokens, mask) for mask in config.masks]
        seeds = np.concatenate(seeds_by_mask)
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._positions = np.concatenate(
            [np.arange(len(mask_seeds), dtype=np.int32) for mask_seeds in seeds_by_mask]
        )[order]
        hash_bits = min(len(seeds).bit_length() + 5, 25)
        self._shift = np.uint64(64 - hash_bits)
        self._occupied = np.zeros(1 << hash_bits, bool)
        self._occupied[seeds >> self._shift] = True

    def overlaps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, item index and number of covered item tokens for each overlapping pair."""
        tokens, offsets = _hash_tokens(texts)
        stride = len(self.tokens) + 1
        match_keys = np.zeros(0, np.int64)
        for text_hits, item_hits in self._hits(tokens):
            text_idx, positions = self._verify(tokens, offsets, text_hits, item_hits)
            match_keys = np.union1d(match_keys, text_idx * stride + positions)
        item_idx = np.searchsorted(self.offsets, match_keys % stride, "right") - 1
        pair_keys, n_shared = np.unique(
            match_keys // stride * len(self.offsets) + item_idx, return_counts=True
        )
        return *np.divmod(pair_keys, len(self.offsets)), n_shared

    def _hits(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of matching seeds in ``tokens`` and in the benchmark, in bounded batches."""
        for mask in self.overlap.masks:
            seeds = _seeds(tokens, mask)
            candidates = np.flatnonzero(
                self._occupied.take((seeds >> self._shift).view(np.int64))
            )
            starts, stops = (
                np.searchsorted(self._seeds, seeds[candidates], side)
                for side in ("left", "right")
            )
            counts = stops - starts
            for chunk in arrays.chunk_slices(counts, _HITS_PER_PASS):
                yield np.repeat(candidates[chunk], counts[chunk]), self._positions[
                    arrays.concat_ranges(starts[chunk], counts[chunk])
                ]

    def _verify(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        text_hits: np.ndarray,
        item_hits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Check all windows around each hit. Return the text index and benchmark position of each covered token."""
        window = self.overlap.window
        deltas = np.arange(1 - window, window)

        def get_context(
            hits: np.ndarray, bounds: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            row_idx = np.searchsorted(bounds, hits, "right") - 1
            positions = hits[:, None] + deltas
            return (
                row_idx,
                positions,
                (positions >= bounds[row_idx, None])
                & (positions < bounds[row_idx + 1, None]),
            )

        text_idx, text_positions, in_text = get_context(text_hits, offsets)
        item_idx, item_positions, in_item = get_context(item_hits, self.offsets)
        is_mismatch = tokens.take(text_positions, mode="clip") != self.tokens.take(
            item_positions, mode="clip"
        )
        # A single position outside either text is enough to reject the window.
        cum_mismatches = np.pad(
            np.where(in_text & in_item, is_mismatch, window), ((0, 0), (1, 0))
        ).cumsum(axis=1)

        lengths = np.minimum(np.diff(self.offsets)[item_idx], window)[:, None]
        max_mismatches = np.where(lengths == window, self.overlap.substitutions, 0)
        n_mismatches = (
            np.take_along_axis(cum_mismatches, np.arange(window) + lengths, 1)
            - cum_mismatches[:, :window]
        )
        hit_idx, starts = np.nonzero(
            (n_mismatches <= max_mismatches)
            & (lengths >= min(map(len, self.overlap.masks)))
        )
        flat_starts = hit_idx * len(deltas) + starts
        covered = np.flatnonzero(
            arrays.coverage_mask(
                flat_starts, flat_starts + lengths[hit_idx, 0], item_positions.size
            )
        )
        return text_idx[covered // len(deltas)], item_positions.ravel()[covered]
