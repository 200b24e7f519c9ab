"""Substring deduplication: remove long passages from each document that already occur in an earlier document.

Documents are hash-partitioned by id into small shards, and each shard builds an Aho-Corasick automaton from only the
duplicate passages it can contain. Automaton size is therefore independent of corpus size, and a passage shared by a
third of all documents costs one row per shard.

1. Compute each window's anchor: the minimum hash of its short n-grams, usually shared with neighbouring windows. Equal
   windows have equal anchors, so only windows whose anchor occurs in multiple documents can be duplicates.
2. Group those candidates by their full hash to confirm the duplicates and find the first document containing each.
3. Merge windows that are always adjacent within a shard into passages, and fetch their text from the first document.
4. Scan every document with its shard's automaton, which matches the actual words rather than hashes.

The texts are shuffled once, and every step reuses that shuffle.
"""

import math
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadshape.llm import arrays, frames
from loadshape.llm.words import Words, ngram_hashes

SHARD_BYTES = 2 << 20
# Windows whose anchor occurs in more shards than this are hot keys: their rows are never shuffled to a single task.
HOT_WINDOW_SHARD_THRESHOLD = 1_000

# Limits on automaton depth and size. Longer passages are split, and excess passages go into additional automata.
_WINDOWS_PER_PASSAGE = 512
_CHARS_PER_AUTOMATON = 1 << 20

_PASSAGE_COLUMNS = ["source_id", "source_start", "length"]
_PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in _PASSAGE_COLUMNS)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window_size`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats within a single document are kept. Returns one row per
    document: ``n_words``, ``n_removed``, the ``removed`` spans as half-open word ranges, and the ``text`` without those
    words and their trailing whitespace. Null text is treated as empty. Rows with a null id are dropped, and duplicate
    ids keep only the maximum text. Other columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    docs = frames.deduplicate_by_id(frames.select_id_and_text(docs))
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text") + arrays.ROW_BYTES)).head()[0] or 1
    )

    def assign_shard(id_column: str, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shard",
            F.pmod(F.xxhash64(id_column), F.lit(math.ceil(total_bytes / shard_bytes))),
        )

    def apply_per_shard(
        df: DataFrame, func: Callable[[_Shard, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = (
            assign_shard("doc_id", docs).groupBy("shard").cogroup(df.groupBy("shard"))
        )
        return cogrouped.applyInArrow(
            lambda shard_docs, table: func(_Shard(shard_docs, window_size), table),
            schema,
        )

    anchors = (
        assign_shard("doc_id", docs)
        .groupBy("shard")
        .applyInArrow(
            lambda shard_docs: _Shard(shard_docs, window_size).anchors(),
            "anchor long, shard long, in_several boolean",
        )
    )
    anchor_aggs = {
        "recurs": F.bool_or("in_several") | (F.count("*") > 1),
        "is_hot": F.count("*") > HOT_WINDOW_SHARD_THRESHOLD,
    }
    windows = apply_per_shard(
        frames.with_group_aggregates(anchors, ["anchor"], **anchor_aggs)
        .filter("recurs")
        .select("anchor", "shard", "is_hot"),
        _Shard.candidate_windows,
        "fingerprint long, start long, slot_shift long, doc_id long, in_several boolean, is_hot boolean",
    )
    duplicate_windows = _with_first_occurrence(windows).filter(
        "in_several OR doc_id > source.doc_id"
    )
    passage_refs = (
        assign_shard("doc_id", duplicate_windows)
        .withColumn("slot", F.col("start") + F.col("slot_shift"))
        .selectExpr(
            "shard",
            "slot",
            "source.doc_id AS source_id",
            "source.start - slot AS shift",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda table: _merge_windows(table, window_size),
            f"shard long, {_PASSAGE_SCHEMA}",
        )
    )
    excerpt_requests = assign_shard(
        "source_id", passage_refs.select(_PASSAGE_COLUMNS).distinct()
    )
    excerpts = apply_per_shard(
        excerpt_requests, _Shard.excerpts, f"{_PASSAGE_SCHEMA}, passage string"
    )
    passages = passage_refs.join(excerpts, _PASSAGE_COLUMNS).select(
        "shard", "source_id", "passage"
    )
    return apply_per_shard(passages, _Shard.without, _RESULT_SCHEMA)


def _with_first_occurrence(windows: DataFrame) -> DataFrame:
    """Add a ``source`` column with each window's first occurrence in the corpus.

    Each shard emits a window once, so non-hot windows have few rows and can be grouped in a single shuffle. Hot
    windows are partially aggregated within tasks and joined back to avoid skew.
    """
    first_occurrence = F.min(F.struct("doc_id", "start"))
    is_hot = F.col("is_hot")
    non_hot = windows.filter(~is_hot).withColumn(
        "source", first_occurrence.over(Window.partitionBy("fingerprint"))
    )
    return non_hot.unionByName(
        frames.with_group_aggregates(
            windows.filter(is_hot), ["fingerprint"], source=first_occurrence
        )
    )


def _merge_windows(windows: pa.Table, window_size: int) -> pa.Table:
    """Merge windows into passages where they are adjacent both in the source and everywhere in the shard.

    A window's start in its source is encoded as a ``shift`` from its slot. The shift is constant within a passage, so
    it compresses well in a shuffle.
    """
    windows = windows.sort_by("slot")
    slot, source_id, shift = (
        windows[name].to_numpy() for name in ("slot", "source_id", "shift")
    )
    start = slot + shift
    is_adjacent = (
        (np.diff(slot) == 1) & (np.diff(source_id) == 0) & (np.diff(shift) == 0)
    )
    is_adjacent &= start[1:] % _WINDOWS_PER_PASSAGE > 0
    first_idx = np.flatnonzero(np.append(True, ~is_adjacent))
    lengths = np.diff(first_idx, append=len(windows)) + window_size - 1
    return pa.table(
        [
            windows["shard"].take(first_idx),
            source_id[first_idx],
            start[first_idx],
            lengths,
        ],
        ["shard", *_PASSAGE_COLUMNS],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _Shard:
    """The documents of one shard, sorted by id."""

    def __init__(self, docs: pa.Table, window_size: int) -> None:
        docs = docs.sort_by("doc_id")
        self.number = docs["shard"][0].as_py()
        self.ids = docs["doc_id"].to_numpy()
        self.window = window_size
        self.words = Words(docs["text"].combine_chunks())

    def anchors(self) -> pa.Table:
        """Return each distinct anchor and whether it occurs in multiple documents in this shard."""
        _, doc_idx, anchors = self._windows(self.words.hashes())
        run_starts = np.flatnonzero(
            (anchors != np.roll(anchors, 1)) | (np.diff(doc_idx, prepend=-1) != 0)
        )
        anchors = anchors[run_starts]
        doc_idx = doc_idx[run_starts]
        _, first_idx, in_multiple_docs = _index_keys(anchors, doc_idx)
        return pa.table(
            {
                "anchor": anchors[first_idx],
                "shard": np.full(len(first_idx), self.number),
                "in_several": in_multiple_docs,
            }
        )

    def candidate_windows(self, duplicate_anchors: pa.Table) -> pa.Table:
        """Return the first occurrence of each distinct window whose anchor is in ``duplicate_anchors``.

        Two windows get consecutive slots (``start + slot_shift``) only if they always occur together in this shard.
        """
        hashes = self.words.hashes()
        positions, doc_idx, anchors = self._windows(hashes)
        anchor_idx = pc.index_in(anchors, duplicate_anchors["anchor"].combine_chunks())
        is_candidate = anchor_idx.is_valid().to_numpy(zero_copy_only=False)
        positions = positions[is_candidate]
        doc_idx = doc_idx[is_candidate]
        fingerprints = ngram_hashes(hashes, positions, self.window).view(np.int64)
        codes, first_idx, in_multiple_docs = _index_keys(fingerprints, doc_idx)
        counts = np.bincount(codes)
        is_adjacent = (
            (np.diff(positions) == 1) & (np.diff(codes) == 1) & (np.diff(doc_idx) == 0)
        )
        adjacent_counts = np.bincount(codes[1:][is_adjacent], minlength=len(counts))
        is_run_start = (adjacent_counts != counts) | (
            adjacent_counts != np.roll(counts, 1)
        )
        start = positions[first_idx] - self.words.offsets[doc_idx[first_idx]]
        return pa.table(
            {
                "fingerprint": fingerprints[first_idx],
                "start": start,
                "slot_shift": np.cumsum(1 + is_run_start) - start,
                "doc_id": self.ids[doc_idx[first_idx]],
                "in_several": in_multiple_docs,
                "is_hot": duplicate_anchors["is_hot"].take(
                    anchor_idx.drop_null().take(first_idx)
                ),
            }
        )

    def excerpts(self, requests: pa.Table) -> pa.Table:
        """Return the text of each passage requested from this shard."""
        first_word = (
            self.words.offsets[np.searchsorted(self.ids, requests["source_id"])]
            + requests["source_start"].to_numpy()
        )
        byte_ranges = zip(
            self.words.starts[first_word],
            self.words.ends[first_word + requests["length"].to_numpy() - 1],
            strict=True,
        )
        texts = pa.array(
            [self.words.data[start:end].tobytes() for start, end in byte_ranges],
            pa.string(),
        )
        return requests.select(_PASSAGE_COLUMNS).append_column("passage", texts)

    def without(self, passages: pa.Table) -> pa.Table:
        """Return the documents after removing every passage whose source is an earlier document."""
        words = self.words
        matches = np.fromiter(self._occurrences(passages), np.dtype((np.int64, 2)))
        is_removed = arrays.coverage_mask(matches[:, 0], matches[:, 1], len(words))
        continues_span = np.zeros(len(words) + 1, bool)
        continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
        continues_span[words.offsets] = False
        starts = np.flatnonzero(is_removed & ~continues_span[:-1])
        ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
        span_offsets = np.searchsorted(starts, words.offsets)
        doc_idx = arrays.offsets_to_row_indices(span_offsets)

        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.byte_offsets[doc_idx + 1],
        )
        output_bytes = np.delete(
            words.data, arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
        )
        output_offsets = (
            words.byte_offsets
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        spans = pa.StructArray.from_arrays(
            [starts - words.offsets[doc_idx], ends - words.offsets[doc_idx]],
            ["start", "end"],
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "n_words": words.counts,
                "n_removed": arrays.row_sums(ends - starts, span_offsets),
                "removed": arrays.to_list_array(spans, span_offsets),
                "text": arrays.bytes_to_strings(output_bytes, output_offsets).cast(
                    pa.string()
                ),
            }
        )

    def _windows(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word position, document index and anchor of every window."""
        ngram_size = max(1, self.window // 3)
        ngrams = ngram_hashes(
            hashes, np.arange(len(hashes) - ngram_size + 1), ngram_size
        ).view(np.int64)
        positions, doc_idx = self.words.windows(self.window)
        return (
            positions,
            doc_idx,
            _sliding_minimum(ngrams, self.window - ngram_size + 1)[positions],
        )

    def _occurrences(self, passages: pa.Table) -> Iterator[tuple[int, int]]:
        """Yield the half-open word range of each passage match in a document later than the passage's source."""
        passage_words = Words(passages["passage"].combine_chunks())
        encoded, width = _encode_as_string(
            arrays.factorize(
                pa.concat_arrays([self.words.strings(), passage_words.strings()])
            )
        )
        doc_offsets = self.words.offsets.tolist()
        passage_offsets = (len(self.words) + passage_words.offsets).tolist()
        payloads = list(
            zip(
                passages["source_id"].to_pylist(),
                passage_words.counts.tolist(),
                strict=True,
            )
        )
        for chunk in arrays.chunk_slices(
            width * passage_words.counts, _CHARS_PER_AUTOMATON
        ):
            automaton = ahocorasick.Automaton()
            for i in range(chunk.start, chunk.stop):
                automaton.add_word(
                    encoded[
                        width * passage_offsets[i] : width * passage_offsets[i + 1]
                    ],
                    payloads[i],
                )
            automaton.make_automaton()
            for doc_id, doc_start, doc_end in zip(
                self.ids.tolist(), doc_offsets, doc_offsets[1:], strict=False
            ):
                for last_char_idx, (source_id, length) in automaton.iter(
                    encoded[width * doc_start : width * doc_end]
                ):
                    if source_id < doc_id:
                        end = doc_start + last_char_idx // width + 1
                        yield end - length, end


def _index_keys(
    keys: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factorize keys, returning the codes, each code's first index, and whether it occurs in multiple documents."""
    codes = arrays.factorize(keys)
    first_idx = arrays.first_occurrence_indices(codes)
    return (
        codes,
        first_idx,
        np.bincount(
            codes[doc_idx != doc_idx[first_idx][codes]], minlength=len(first_idx)
        )
        > 0,
    )


def _encode_as_string(codes: np.ndarray) -> tuple[str, int]:
    """Encode each word code as a fixed-width character sequence, and return the string and that width.

    Each position uses its own 32-character alphabet. This aligns matches to word boundaries and limits the fan-out of
    automaton nodes, whose children are searched linearly.
    """
    width = max(1, math.ceil(int(codes.max(initial=0)).bit_length() / 5))
    digits = [
        (codes >> 5 * position & 31 | 32 * position).astype(np.uint8)
        for position in range(width)
    ]
    return np.column_stack(digits).tobytes().decode("latin-1"), width
