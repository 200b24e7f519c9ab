"""Store the token ids of a corpus as grammar-compressed shards with random access.

The token ids of all documents are concatenated into one stream in ``doc_id`` order and stored as two Parquet tables:

- ``shards`` has one row per roughly one million tokens, with their Re-Pair grammar, the documents in the shard, the
  partition (``part``) it belongs to, and its ``offset`` within that partition.
- ``parts`` has one row per write task, with its start offset in the stream. It is written last and serves as the
  completion marker.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadshape.llm import arrays, frames, grammar, pieces
from loadshape.runtime import create_small_df

# Bytes of input text per shard. Larger shards compress better, while smaller ones make seeks faster.
SHARD_BYTES = 3 << 20

_SHARDS_SCHEMA = (
    "part long, offset long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>,"
    f" doc_lengths array<long>, {grammar.SCHEMA}"
)
_PARTS_SCHEMA = "part long, part_start long"


def write(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and write the stream to a new directory.

    Null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored, and empty input produces a valid, empty dataset.
    """
    spark = docs.sparkSession
    get_encoder = pieces.broadcast_tokenizer(
        spark, pieces.read_tokenizer_definition(tokenizer_file), TokenEncoder
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for row_slice in arrays.text_slices(batch["text"], shard_bytes):
                token_ids, doc_offsets = get_encoder().encode(batch["text"][row_slice])
                token_ids = np.insert(token_ids, doc_offsets[1:], end_id)
                doc_ids = batch["doc_id"][row_slice].to_numpy()
                position_fields = {
                    "part": TaskContext.get().partitionId(),
                    "offset": offset,
                    "n_tokens": len(token_ids),
                }
                index_fields = {
                    "first_doc_id": doc_ids[0],
                    "last_doc_id": doc_ids[-1],
                    "doc_ids": doc_ids,
                }
                content_fields = {
                    "doc_lengths": np.diff(doc_offsets) + 1,
                    **grammar.compress(token_ids).to_fields(),
                }
                yield pa.RecordBatch.from_pylist(
                    [position_fields | index_fields | content_fields]
                )
                offset += len(token_ids)

    sorted_docs = (
        frames.deduplicate_by_id(frames.select_id_and_text(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    # Rows are large, so use small row groups to limit how much a reader fetches beyond the shards it needs.
    parquet_options = {
        "parquet.block.size": 8 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.enable.dictionary": False,
    }
    sorted_docs.mapInArrow(encode_shards, _SHARDS_SCHEMA).write.options(
        **parquet_options
    ).parquet(f"{path}/shards", compression="zstd")

    part_sizes = sorted(
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    part_starts = arrays.lengths_to_offsets(
        np.array([n_tokens for _, n_tokens in part_sizes], np.int64)
    ).tolist()
    parts = [(part, part_starts[index]) for index, (part, _) in enumerate(part_sizes)]
    create_small_df(spark, parts, _PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``, as ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids, including the end token, as little-endian unsigned 32-bit integers.
    """
    requested_ids = None if doc_ids is None else sorted(doc_ids)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            shard_grammar, shard_doc_ids = grammar.Grammar.from_fields(shard), np.array(
                shard["doc_ids"]
            )
            doc_offsets = arrays.lengths_to_offsets(np.array(shard["doc_lengths"]))
            doc_ranges = (
                [(0, len(shard_doc_ids))]
                if requested_ids is None
                else [
                    (k, k + 1)
                    for k in np.flatnonzero(np.isin(shard_doc_ids, requested_ids))
                ]
            )
            for start, stop in doc_ranges:
                offsets = doc_offsets[start : stop + 1]
                position_fields = {
                    "doc_id": shard_doc_ids[start:stop],
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {
                        **position_fields,
                        "ids": _to_binary_array(
                            shard_grammar.decode(offsets[0], offsets[-1]),
                            offsets - offsets[0],
                        ),
                    }
                )

    shards = _read_shards(spark, path)
    if requested_ids is not None:
        overlaps_id_range = (F.col("last_doc_id") >= min(requested_ids, default=0)) & (
            F.col("first_doc_id") <= max(requested_ids, default=0)
        )
        shards = shards.filter(
            overlaps_id_range
            & F.arrays_overlap("doc_ids", F.lit(requested_ids).cast("array<long>"))
        )
    return shards.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            token_ids = grammar.Grammar.from_fields(shard).decode(
                start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {
                    "start": [max(start, shard["start"])],
                    "ids": _to_binary_array(token_ids, np.array([0, len(token_ids)])),
                }
            )

    overlapping_shards = _read_shards(spark, path).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    )
    return overlapping_shards.mapInArrow(decode_ranges, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    joined_df = frames.size_aware_join(
        shards,
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"),
        ["part"],
        "inner",
    )
    return joined_df.withColumn("start", F.col("part_start") + F.col("offset"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class TokenEncoder:
    """Encodes texts with the ``tokenizers`` library, caching each distinct piece when the tokenizer allows it."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = None
        if pieces.is_plain_byte_level_bpe(definition):
            added_tokens = self._tokenizer.get_added_tokens_decoder()
            byte_lengths = {
                token_id: len(token)
                for token, token_id in self._tokenizer.get_vocab().items()
            }
            byte_lengths |= {
                token_id: len(token.content.encode())
                for token_id, token in added_tokens.items()
            }
            self._bytes_of_id = np.bincount(
                list(byte_lengths), list(byte_lengths.values())
            ).astype(np.int64)
            self._memory = pieces.PieceCache(pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if self._memory is None:
            return self._encode(texts.to_pylist())
        encoded, offsets = self._memory.apply(self._encode_pieces, texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library does not parallelise beyond this task's core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        token_ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        lengths = np.array([len(ids) for ids in token_ids], np.int64)
        return np.concatenate(
            [np.zeros(0, np.uint32), *token_ids]
        ), arrays.lengths_to_offsets(lengths)

    def _encode_pieces(self, distinct_pieces: pa.Array) -> pa.Array:
        token_ids, _ = self._encode(pieces.coalesce_pieces(distinct_pieces))
        _, piece_offsets = arrays.strings_to_bytes(distinct_pieces)
        return arrays.to_list_array(
            token_ids,
            np.searchsorted(
                arrays.lengths_to_offsets(self._bytes_of_id[token_ids]), piece_offsets
            ),
        )
