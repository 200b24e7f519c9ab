"""Vectorized tokenization and word hashing for batches of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from loadshape.llm import arrays

# Any odd base is invertible modulo 2**64, so an n-gram's rolling hash can be computed from two prefix sums.
_HASH_BASE = 0xD6E8FEB86659FD93
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]`` (exclusive),
    and ``byte_offsets`` gives its byte range in the same way.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_whitespace,
    ) -> None:
        self.data, self.byte_offsets = arrays.strings_to_bytes(texts)
        self._inside = ~is_separator(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        return arrays.bytes_to_strings(
            self.data[self._inside], arrays.lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Hashes are stable across batches."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
            return arrays.mix64(
                (uint64_view[positions] << excess_bits)
                + remaining.astype(np.uint64) * np.uint64(_HASH_BASE)
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra)
        offsets = 8 * arrays.concat_ranges(np.ones_like(n_extra), n_extra)
        np.add.at(
            hashes,
            word_ids,
            hash_chunks(self.starts[word_ids] + offsets, lengths[word_ids] - offsets),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def ngram_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit rolling hash of each word n-gram. The cost is independent of the n-gram length."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_BASE, _HASH_BASE_INVERSE)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return arrays.mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )
