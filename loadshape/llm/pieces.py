"""Cache tokenisation results so that each distinct piece of text is tokenised once.

A byte-level BPE token never spans a non-whitespace character and the whitespace after it. Texts can therefore be split
at those boundaries into pieces, usually a space and a word, and tokenised independently with identical results. Pieces
repeat so often in a corpus that caching them saves most of the work.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from loadshape.llm import arrays
from loadshape.llm.words import is_whitespace

T = TypeVar("T")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CACHE_BYTES = 16 << 20
_PIECES_PER_RUN = 256
# Non-ASCII whitespace characters (U+3000 is the highest) and a lookup table of their last two UTF-8 bytes.
_UNICODE_SPACES = [
    character for character in map(chr, range(0x80, 0x3001)) if character.isspace()
]
_UNICODE_SPACE_SUFFIXES = np.zeros(1 << 16, bool)
_UNICODE_SPACE_SUFFIXES[
    [int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES]
] = True


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")


def is_plain_byte_level_bpe(definition: str) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer, which is lossless and encodes pieces independently."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(_is_plain_token(token) for token in config["added_tokens"])
    )


def _is_plain_token(added_token: dict) -> bool:
    has_space = any(map(str.isspace, added_token["content"]))
    return not (
        has_space
        or any(added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
    )


def broadcast_tokenizer(
    spark: SparkSession, definition: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer definition and return a getter that lazily builds one instance per worker process."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
        return state["built"]

    return get_or_create


def _piece_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where ASCII whitespace follows a character known not to be whitespace."""
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_UNICODE_SPACE_SUFFIXES[
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    ]
    return is_boundary


def coalesce_pieces(pieces: pa.Array) -> list[str]:
    """Concatenate adjacent pieces wherever the tokenizer will split them again, to reduce tokenizer calls."""
    data, offsets = arrays.strings_to_bytes(pieces)
    must_split = ~_piece_boundaries(data)[offsets]
    must_split[::_PIECES_PER_RUN] = True
    return arrays.bytes_to_strings(data, offsets[must_split]).to_pylist()


class PieceCache:
    """Size-bounded cache of a single vectorised function's results, keyed by text piece."""

    def __init__(self, result_type: pa.DataType) -> None:
        self._pieces = pa.chunked_array([], pa.large_string())
        self._results = pa.array([], result_type)

    def apply(
        self, func: Callable[[pa.Array], pa.Array], texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every piece in order, and each text's offset into the pieces."""
        data, offsets = arrays.strings_to_bytes(texts)
        is_boundary = _piece_boundaries(data)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(arrays.bytes_to_strings(data, piece_offsets))
        return self._results_for(func, encoded.dictionary).take(
            encoded.indices
        ), np.searchsorted(piece_offsets, offsets)

    def _results_for(
        self, func: Callable[[pa.Array], pa.Array], distinct_pieces: pa.Array
    ) -> pa.Array:
        # Build the hash table on the chunk's pieces, because the cache quickly grows much larger.
        chunk_idx = pc.index_in(self._pieces, value_set=distinct_pieces)
        result_idx = np.full(len(distinct_pieces), -1)
        result_idx[chunk_idx.drop_null().to_numpy()] = np.flatnonzero(
            chunk_idx.is_valid().to_numpy()
        )
        cache_misses = np.flatnonzero(result_idx < 0)
        result_idx[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = distinct_pieces.take(cache_misses)
        results = pa.concat_arrays([self._results, func(new_pieces)])
        if self._pieces.nbytes + new_pieces.nbytes <= _CACHE_BYTES:
            self._pieces, self._results = (
                pa.chunked_array([*self._pieces.chunks, new_pieces]),
                results,
            )
        return results.take(result_idx)
