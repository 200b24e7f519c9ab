"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Each pass replaces a batch of the most
frequent pairs, so that a few vectorised passes do the work of thousands of single replacements.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from loadshape.llm import arrays

# A rule takes as much storage as four symbols, so it needs at least five uses to save space.
MIN_PAIR_COUNT = 5
# Each pass replaces the pairs whose count is at least this fraction of the maximum count.
_PASS_FRACTION = 1 / 256
# Stop when a pass at the minimum count threshold shortens the sequence by less than this fraction.
_MIN_SAVING = 0.05

SCHEMA = "alphabet binary, rules binary, rule_lengths binary, sequence binary"


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    A terminal symbol ``s`` maps to the id ``alphabet[s]``, and a nonterminal to the pair ``rules[s - len(alphabet)]``.
    ``rule_lengths`` holds the expanded length of each rule, so that any range can be decoded independently.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        offsets = arrays.lengths_to_offsets(lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        start = max(start, 0)
        if start >= stop:
            return self.alphabet[:0]
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        # Write each symbol at its output offset, then expand nonterminals in place until only terminals remain.
        symbols = self.sequence[first:last].astype(np.int64)
        positions = offsets[first:last] - offsets[first]
        decoded = np.zeros(offsets[last] - offsets[first], np.int64)
        left_symbols, right_symbols = self.rules.T.astype(np.int64)
        while len(symbols):
            decoded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            rule_idx = symbols[nonterminal_idx] - n_terminals
            positions = positions[nonterminal_idx]
            left = left_symbols[rule_idx]
            symbols = np.concatenate([left, right_symbols[rule_idx]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return self.alphabet[decoded[start - offsets[first] : stop - offsets[first]]]

    def to_fields(self) -> dict[str, bytes]:
        """Serialize to the ``SCHEMA`` fields, little-endian. Symbols use uint16 if all fit; all else uses uint32."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        dtypes = {
            "alphabet": "<u4",
            "rules": symbol_dtype,
            "rule_lengths": "<u4",
            "sequence": symbol_dtype,
        }
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in dtypes.items()
        }

    @classmethod
    def from_fields(cls, fields: dict[str, bytes]) -> "Grammar":
        alphabet, rule_lengths = (
            np.frombuffer(fields[name], "<u4") for name in ("alphabet", "rule_lengths")
        )
        symbol_dtype = _symbol_dtype(len(alphabet) + len(rule_lengths))
        rules, sequence = (
            np.frombuffer(fields[name], symbol_dtype) for name in ("rules", "sequence")
        )
        return cls(alphabet, rules.reshape(-1, 2), rule_lengths, sequence)


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress ``token_ids`` into a grammar. The rule count is capped so two-byte symbols never need a wider dtype."""
    encoded = pc.dictionary_encode(token_ids)
    alphabet = encoded.dictionary.to_numpy()
    sequence = encoded.indices.to_numpy().astype(_symbol_dtype(len(alphabet)))
    rules = np.zeros((0, 2), sequence.dtype)
    lengths = np.ones(len(alphabet), np.int64)
    min_count = np.inf
    while len(sequence) >= 2 * MIN_PAIR_COUNT and (
        n_free_symbols := np.iinfo(sequence.dtype).max + 1 - len(lengths)
    ):
        pairs, slots, counts = _count_pairs(sequence)
        min_count = max(
            MIN_PAIR_COUNT, min(min_count / 2, counts.max() * _PASS_FRACTION)
        )
        frequent_slots = np.flatnonzero(counts >= min_count)
        frequent_slots = frequent_slots[
            np.argsort(counts[frequent_slots], kind="stable")
        ]
        positions, ranks = _disjoint_occurrences(slots, frequent_slots, len(counts))
        selected_ranks = np.flatnonzero(np.bincount(ranks) >= MIN_PAIR_COUNT)[::-1][
            :n_free_symbols
        ]

        symbol_by_rank = np.zeros(len(frequent_slots), sequence.dtype)
        symbol_by_rank[selected_ranks] = len(lengths) + np.arange(len(selected_ranks))
        new_rules = pairs[frequent_slots[selected_ranks]]
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        prev_length = len(sequence)
        sequence = _replace_pairs(sequence, positions, symbol_by_rank.take(ranks))
        if (
            min_count == MIN_PAIR_COUNT
            and prev_length - len(sequence) < _MIN_SAVING * prev_length
        ):
            break
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _count_pairs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count adjacent pairs in a hash table. Return the pair per slot, the slot per position and the count per slot.

    On a collision the last pair written keeps the slot, which favours frequent pairs. The others map to slot zero and
    are not counted until a later pass, which uses a different hash.
    """
    # Read two adjacent symbols as one double-width integer to form the pair's key.
    keys = np.ndarray(
        len(sequence) - 1,
        f"<u{2 * sequence.itemsize}",
        sequence,
        strides=sequence.strides,
    ).copy()
    hash_bits = max(16, len(keys).bit_length() - 1)
    multiplier = (arrays.mix64(np.array([len(keys)])) | 1).astype(keys.dtype)
    slots = (keys * multiplier >> 8 * keys.itemsize - hash_bits).astype(np.int64) + 1
    hash_table = np.zeros((1 << hash_bits) + 1, keys.dtype)
    hash_table[slots] = keys
    slots *= hash_table.take(slots) == keys
    counts = np.bincount(slots)
    counts[0] = 0
    return hash_table.view(sequence.dtype).reshape(-1, 2), slots, counts


def _disjoint_occurrences(
    slots: np.ndarray, frequent_slots: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of the pairs in ``frequent_slots``, and their ranks among those pairs.

    Overlaps are resolved in favour of the higher rank. In a run of one symbol, every other position is selected.
    """
    priority_by_slot = np.zeros(n_slots, np.int32)
    priority_by_slot[frequent_slots] = 2 * np.arange(1, len(frequent_slots) + 1)
    priority = np.pad(priority_by_slot.take(slots), 1)
    priority[1::2] += 1
    positions = np.flatnonzero(
        priority[1:-1] > np.maximum(np.maximum(priority[:-2], priority[2:]), 1)
    )
    return positions, (priority[1:].take(positions) >> 1) - 1


def _replace_pairs(
    sequence: np.ndarray, positions: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Replace the pairs at ``positions`` with ``symbols``. Symbol zero means no rule and leaves the pair unchanged."""
    positions = positions.compress(symbols > 0)
    symbols = symbols.compress(symbols > 0)
    sequence, keep_mask = sequence.copy(), np.ones(len(sequence), bool)
    sequence[positions], keep_mask[positions + 1] = symbols, False
    return sequence.compress(keep_mask)
