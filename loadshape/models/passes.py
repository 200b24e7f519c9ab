"""Repeated aggregation passes over a numeric table, used by the iterative estimators."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.models.base import as_matrix
from loadshape.runtime import checkpoint

BLOCK_ROWS = 10_000

_AGGREGATE_IDENTITIES = {"sum": 0.0, "min": np.inf, "max": -np.inf}
_DOWNCAST_DTYPES = (np.uint8, np.uint16, np.uint32, np.float32)


@cache
def prepare_worker() -> None:
    """Freeze existing objects so the worker's GC after each task skips imported modules, which are slow to scan."""
    gc.collect()
    gc.freeze()


def _downcast(values: np.ndarray) -> np.ndarray:
    with np.errstate(all="ignore"):
        for candidate in map(values.astype, _DOWNCAST_DTYPES):
            if np.array_equal(
                candidate.astype(float).view(np.int64), values.view(np.int64)
            ):
                return candidate
    return values


def to_bytes(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as a header of dtype codes followed by each row in its smallest lossless dtype."""
    rows = list(map(_downcast, np.asarray(matrix, float)))
    return b"".join(
        [
            *(row.dtype.char.encode() for row in rows),
            b":",
            *(row.tobytes() for row in rows),
        ]
    )


def from_bytes(payload: bytes) -> np.ndarray:
    """Deserialize the output of :func:`to_bytes` into a matrix of doubles."""
    dtypes = list(map(np.dtype, payload[: payload.index(b":")].decode()))
    offset = len(dtypes) + 1
    matrix = np.empty(
        (
            len(dtypes),
            (len(payload) - offset) // sum(dtype.itemsize for dtype in dtypes),
        )
    )
    for row, dtype in zip(matrix, dtypes):
        row[:] = np.frombuffer(payload, dtype, len(row), offset)
        offset += len(row) * dtype.itemsize
    return matrix


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches until each has at least ``n_rows`` rows. Only the last batch may have fewer."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + len(batch)) >= n_rows:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


class RowBlocks:
    """Numeric columns, checkpointed once as dense blocks to avoid row-by-row decoding in later passes.

    A block is a matrix with one row per input column, followed by any ``working_columns``, which may contain infinite
    values. Passes keep no state on executors, so losing an executor only affects its running tasks. The trade-off is
    that every pass transfers all blocks to Python again, so they are stored in downcast dtypes.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        working_columns: Sequence[str] = (),
        block_rows: int | None = None,
    ) -> None:
        block_size = block_rows or BLOCK_ROWS

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                coalesce_batches(batches, block_rows) if block_rows else batches
            ):
                for start in range(0, batch.num_rows, block_size):
                    block = as_matrix(batch.slice(start, block_size).columns)
                    if not np.isfinite(block[: len(columns)]).all():
                        raise ValueError(
                            "cannot learn from null, NaN or infinite values"
                        )
                    yield pa.record_batch({"block": [to_bytes(block)]})

        self._width = len(columns) + len(working_columns)
        numeric_df = df.select(
            [F.col(name).cast("double") for name in (*columns, *working_columns)]
        )
        self._blocks = checkpoint(numeric_df.mapInArrow(pack_blocks, "block binary"))

    def replace(
        self, transform_fn: Callable[[np.ndarray], np.ndarray], new_width: int
    ) -> None:
        """Replace every block in one pass with ``transform_fn(block)``, which must have ``new_width`` matrix rows."""
        width = self._width

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for payload in batch["block"]:
                    block = transform_fn(from_bytes(payload.as_py()).reshape(width, -1))
                    yield pa.record_batch({"block": [to_bytes(block)]})

        self._blocks, self._width = (
            checkpoint(self._blocks.mapInArrow(transform_blocks, "block binary")),
            new_width,
        )

    def aggregate(
        self,
        update_fn: Callable[[np.ndarray, np.ndarray], None],
        shape: tuple[int, ...],
        agg_funcs: Sequence[str] = (),
    ) -> np.ndarray:
        """Aggregate all blocks in one pass. ``update_fn(acc, block)`` updates an accumulator of ``shape`` in place.

        The first axis indexes the statistics and the others identify a cell, such as a tree and a node. Statistics are
        summed unless ``agg_funcs`` specifies ``sum``, ``min`` or ``max`` for each. Each task emits only the cells it
        updated, Spark merges them by cell, and only the merged array is collected to the driver.
        """
        width, agg_funcs = self._width, agg_funcs or ["sum"] * shape[0]
        identities = [[_AGGREGATE_IDENTITIES[func]] for func in agg_funcs]
        n_cells = math.prod(shape[1:])
        stat_cols = [f"s{index}" for index in range(shape[0])]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_worker()
            acc = np.repeat(identities, n_cells, axis=1)
            for batch in batches:
                for block in batch["block"]:
                    update_fn(
                        acc.reshape(shape), from_bytes(block.as_py()).reshape(width, -1)
                    )
            updated_cells = np.flatnonzero((acc != identities).any(axis=0))
            yield pa.record_batch(
                [updated_cells, *acc.take(updated_cells, axis=1)], ["cell", *stat_cols]
            )

        partials_df = self._blocks.mapInArrow(
            aggregate_partition,
            ", ".join(["cell long", *(f"{name} double" for name in stat_cols)]),
        )
        merged = (
            partials_df.groupBy("cell").agg(dict(zip(stat_cols, agg_funcs))).toArrow()
        )
        result = np.repeat(identities, n_cells, axis=1)
        result[:, merged["cell"].to_numpy()] = as_matrix(
            [merged[f"{func}({name})"] for name, func in zip(stat_cols, agg_funcs)]
        )
        return result.reshape(shape)
