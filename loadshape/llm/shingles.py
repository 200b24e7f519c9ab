"""Word-shingle sets and one-permutation MinHash signatures for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadshape.llm import arrays
from loadshape.llm.words import Words, ngram_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_PROBES_PER_PASS = 1 << 15


class ShingleSets:
    """The distinct ``shingle_size``-word shingles of each ASCII-lowercased text, as 64-bit hashes.

    A text with fewer words yields a single shingle of all its words. A text with no words yields an empty set.
    """

    def __init__(self, texts: pa.Array, shingle_size: int) -> None:
        words = Words(pc.ascii_lower(texts))
        shingle_lengths = np.minimum(words.counts, shingle_size)
        n_shingles = np.where(
            shingle_lengths > 0, words.counts - shingle_lengths + 1, 0
        )
        text_idx = np.repeat(np.arange(len(texts)), n_shingles)
        hashes = ngram_hashes(
            words.hashes(),
            arrays.concat_ranges(words.offsets[:-1], n_shingles),
            shingle_lengths[text_idx],
        )
        distinct_idx = arrays.first_occurrence_indices(
            arrays.factorize(hashes + text_idx.view(np.uint64))
        )
        self.hashes = hashes[distinct_idx]
        self.owner = text_idx[distinct_idx]
        self.offsets = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return an order-independent 128-bit digest of each set."""
        rehashed = arrays.mix64(self.hashes)
        halves = [
            arrays.row_sums(hashes.view(np.int64), self.offsets)
            for hashes in (self.hashes, rehashed)
        ]
        return pa.array([row.tobytes() for row in np.column_stack(halves)], pa.binary())

    def signatures(self, n_bins: int) -> np.ndarray:
        """Return one MinHash signature per set. The per-bin collision probability equals the Jaccard similarity.

        A single hash assigns shingles to bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012). Empty bins
        are densified by copying the first non-empty bin in a random probe sequence, which is specific to the bin and
        shared by all sets (Shrivastava, 2017).
        """
        min_hashes = np.full((len(self.sizes), n_bins), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.ravel(),
            self.owner * n_bins + _hash_to_bin(self.hashes, n_bins),
            self.hashes,
        )
        is_filled = min_hashes != _EMPTY_BIN
        # Sets with a single non-empty bin need no probing, since every probe sequence ends at that bin.
        signatures = np.where(
            is_filled, min_hashes, min_hashes.min(axis=1, keepdims=True)
        )
        set_idx, bin_idx = np.nonzero(
            ~is_filled & (is_filled.sum(axis=1, keepdims=True) > 1)
        )
        attempt = 0
        while len(set_idx):
            n_probes = min(max(1, _PROBES_PER_PASS // len(set_idx)), n_bins)
            probe_bins = _hash_to_bin(
                arrays.mix64(
                    np.arange(n_bins)[:, None] << 32 | attempt + np.arange(n_probes)
                ),
                n_bins,
            )
            probed_hashes = min_hashes[set_idx[:, None], probe_bins[bin_idx]]
            fill_values = probed_hashes[
                np.arange(len(set_idx)), (probed_hashes != _EMPTY_BIN).argmax(axis=1)
            ]
            signatures[set_idx, bin_idx] = fill_values
            set_idx = set_idx[fill_values == _EMPTY_BIN]
            bin_idx = bin_idx[fill_values == _EMPTY_BIN]
            attempt = attempt + n_probes
        return signatures

    def buckets(self, n_bands: int, band_width: int) -> np.ndarray:
        """Return LSH bucket keys, with one row per set and one hash per signature band."""
        bands = self.signatures(n_bands * band_width).reshape(-1, n_bands, band_width)
        keys = np.arange(n_bands, dtype=np.uint64)
        for position in range(band_width):
            keys = arrays.mix64(keys + bands[:, :, position])
        return keys.view(np.int64)


def _hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).view(
        np.int64
    )
