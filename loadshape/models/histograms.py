"""Histogram-based training of many regression trees on a large table, sharing each pass across all trees.

Rows are binned and sorted once, using one byte per feature. This co-locates similar rows, so each task reaches few
leaves and emits few statistics. Spark aggregates the statistics by tree and selects the splits on the reduce side.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.columns import LABEL
from loadshape.models.base import as_matrix
from loadshape.models.passes import (
    from_bytes,
    coalesce_batches,
    prepare_worker,
    to_bytes,
)
from loadshape.models.sampling import sample_rows
from loadshape.models.sorted_rows import (
    LARGE_BLOCK_ROWS,
    FeatureBlock,
    FeatureRuns,
    exact_sum_resolution,
    repartition_by_range,
    leaf_histograms,
    pack_complex,
)
from loadshape.models.trees import Splits
from loadshape.runtime import checkpoint, run_concurrently, get_or_compute, materialize

SAMPLE_ROWS = 20_000
# Maximum blocks a task buffers while iterating over the trees, and maximum leaves per split-selection group.
BLOCKS_AT_ONCE = 50
LEAVES_AT_ONCE = 256
# Minimum tree depth at which storing per-block histograms pays off, by letting later passes skip most rows.
MIN_DEPTH_TO_SUBTRACT = 4
# Skip a leaf's rows if they make up this fraction of a block, estimated from every nth row. The sums remain exact.
MIN_SHARE_TO_SUBTRACT, SIZE_SAMPLE_STEP = 0.6, 61

# Bin indices with shape (n_features, n_rows) and numeric columns with shape (n_columns, n_rows).
Block = tuple[np.ndarray, np.ndarray]
# Maps a tree index and any subset of a block's rows to (unchanged bins, weights, weighted labels).
ExamplesFn = Callable[
    [int, FeatureBlock, np.ndarray], tuple[FeatureBlock, np.ndarray, np.ndarray]
]

_BLOCKS_SCHEMA = "bins binary, numbers binary"
_BEST_SPLITS_SCHEMA = (
    "tree long, leaf long, feature long, bin long, left double, right double"
)


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values, chosen by quantile if there are too many, padded with infinity."""
    distinct = np.unique(values)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > bins:
        quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
        lower_idx = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
    return np.concatenate(
        [
            (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
            np.full(bins - len(lower_idx), np.inf),
        ]
    )


def _serialize_block(bins: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"bins": [bins.tobytes()], "numbers": [to_bytes(numbers)]})


def _unpacked(
    batches: Iterable[pa.RecordBatch],
    n_features: int,
    kind: np.dtype,
    prepare: Callable[..., Block] | None,
) -> Iterator[Block]:
    prepare_worker()
    for batch in batches:
        for bins, numbers in zip(batch["bins"], batch["numbers"]):
            block = np.frombuffer(bins.as_buffer(), kind).reshape(
                n_features, -1
            ), from_bytes(numbers.as_py())
            yield prepare(*block) if prepare else block


def _block_histograms(
    examples_fn: Callable,
    n_bins: int,
    splits: Splits,
    bins: FeatureBlock,
    runs: FeatureRuns,
    numbers: np.ndarray,
    whole: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves of one tree that a block reaches, and their histograms.

    If non-empty, ``whole`` holds the block's root histograms. A dominant leaf is then derived by histogram subtraction.
    """
    leaf_ids, active_leaves = bins.descend(splits)
    whole = whole.reshape(-1, n_bins)
    if whole.size and len(active_leaves) == 1:
        return active_leaves, whole[None]
    leaf_counts = np.bincount(leaf_ids[::SIZE_SAMPLE_STEP])
    largest_leaf = int(leaf_counts.argmax())
    if (
        not whole.size
        or leaf_counts[largest_leaf] < MIN_SHARE_TO_SUBTRACT * leaf_counts.sum()
    ):
        return active_leaves, leaf_histograms(
            bins.x,
            n_bins,
            runs,
            leaf_ids,
            active_leaves,
            pack_complex(*examples_fn(bins, numbers)[1:]),
        )
    other_rows = np.flatnonzero(leaf_ids != largest_leaf)
    x, numbers = (
        matrix.take(other_rows, axis=1, mode="wrap") for matrix in (bins.x, numbers)
    )
    row_stats = pack_complex(*examples_fn(FeatureBlock(x), numbers)[1:])
    sums = leaf_histograms(
        x,
        n_bins,
        FeatureRuns(x, splits.n_leaves, min_points=0),
        leaf_ids.take(other_rows),
        active_leaves,
        row_stats,
    )
    sums[active_leaves == largest_leaf] = whole - sums.sum(axis=0)
    return active_leaves, sums


def _build_binned_blocks(
    train: DataFrame, features: Sequence[str], bins: int, seed: int
) -> tuple:
    """Return the sorted, unprepared blocks for :class:`BinnedRows`, with the bin edges, label unit and label range."""
    label = F.col(LABEL)
    bin_dtype = np.min_scalar_type(bins - 1)
    row_id_hash = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 32
    ).alias("lot")
    df = train.select(
        *(F.col(name).cast("double") for name in (*features, LABEL)),
        "fold",
        row_id_hash,
    )
    stats_df = df.agg(F.count("*"), F.min(label), F.max(label), F.sum(F.abs(label)))
    sample_fn = partial(sample_rows, df.select(*features, "lot"), SAMPLE_ROWS, seed)
    (n_rows, *label_range, abs_label_sum), sample = run_concurrently(
        train.sparkSession, [stats_df.first, sample_fn]
    )
    edges = np.stack([bin_edges(values, bins) for values in sample.T[:-1]])
    unit = exact_sum_resolution(abs_label_sum)

    @F.arrow_udf("binary")
    def encode_bin_key(*columns: pa.Array) -> pa.Array:
        if not np.isfinite(x := as_matrix(columns)).all():
            raise ValueError("cannot learn from null, NaN or infinite values")
        keys = np.stack(list(map(np.searchsorted, edges, x)), axis=1).astype(
            bin_dtype.newbyteorder(">")
        )
        key_type = pa.binary(len(edges) * bin_dtype.itemsize)
        return pa.Array.from_buffers(
            key_type, len(keys), [None, pa.py_buffer(keys.tobytes())]
        ).cast(pa.binary())

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, LARGE_BLOCK_ROWS):
            keys = (
                batch["key"]
                .cast(pa.binary(len(edges) * bin_dtype.itemsize))
                .buffers()[1]
            )
            bins_by_row = np.frombuffer(
                keys, bin_dtype.newbyteorder(">"), len(batch) * len(edges)
            ).reshape(len(batch), -1)
            yield _serialize_block(
                bins_by_row.T.astype(bin_dtype, order="C"), as_matrix(batch.columns[1:])
            )

    quantised_label = F.rint(label / unit).alias(LABEL)
    keyed_df = materialize(
        df.select(
            encode_bin_key(*features, LABEL).alias("key"),
            quantised_label,
            "fold",
            "lot",
        ),
        "binned-rows",
    )
    partitioned_df = repartition_by_range(keyed_df, n_rows, "key", "lot")
    return (
        checkpoint(
            partitioned_df.sortWithinPartitions("key").mapInArrow(
                pack_blocks, _BLOCKS_SCHEMA
            )
        ),
        edges,
        unit,
        label_range,
    )


class BinnedRows:
    """Binned training data stored as checkpointed blocks. Bin ``edges`` come from a sample and ignore the labels.

    A block's numeric columns are the label, the fold and a 32-bit hash of the row ID, unless ``prepare`` replaces them.
    ``prepare`` runs on every pass until the first :meth:`rewrite`, which is faster than reading wide blocks.
    Labels are quantised to multiples of ``unit``, the finest resolution that sums exactly, so the trees don't depend on
    summation order or task count. Estimators that bin the same cached table with the same settings share the blocks.
    """

    def __init__(
        self,
        train: DataFrame,
        features: Sequence[str],
        bins: int,
        seed: int,
        prepare: Callable[..., Block] | None = None,
    ) -> None:
        settings = tuple(features), bins, seed
        binned_data = get_or_compute(
            train,
            (_build_binned_blocks, *settings),
            partial(_build_binned_blocks, train, *settings),
        )
        self._blocks, self.edges, self.unit, self.label_range = binned_data
        self._kind = np.min_scalar_type(bins - 1)
        self._unpacked = partial(
            _unpacked, n_features=len(features), kind=self._kind, prepare=prepare
        )

    def rewrite(self, update_fn: Callable[..., Block] = lambda *block: block) -> None:
        """Replace the stored blocks with the prepared blocks, optionally transformed by ``update_fn``, in one pass."""
        unpack_blocks = self._unpacked

        def update_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(*update_fn(*block)) for block in unpack_blocks(batches)
            )

        self._blocks = checkpoint(
            self._blocks.mapInArrow(update_blocks, _BLOCKS_SCHEMA)
        )
        self._unpacked = partial(unpack_blocks, prepare=None)

    def grow(
        self, trees: int, depth: int, examples_fn: ExamplesFn
    ) -> tuple[Splits, np.ndarray]:
        """Grow trees with one pass per level. Return splits on bin indices, and leaf means in multiples of ``unit``."""
        splits = Splits(
            np.empty((trees, 0), np.int16), np.empty((trees, 0), self._kind)
        )
        leaf_values = np.zeros((trees, 1))
        blocks_df = self._blocks.withColumn("whole", F.lit(b""))
        if depth >= MIN_DEPTH_TO_SUBTRACT:
            blocks_df = self._with_histograms(splits, examples_fn)
        for _ in range(depth):
            best_splits = self._choices(blocks_df, splits, examples_fn)
            tree, leaf, *feature_and_bin, left, right = (
                column.to_numpy() for column in best_splits.columns
            )
            if len(np.unique(tree)) < trees:
                raise ValueError("there are no rows to learn from")
            level = Splits(
                np.zeros(leaf_values.shape, np.int16),
                np.full(leaf_values.shape, self.edges.shape[1] - 1, self._kind),
            )
            level.feature[tree, leaf], level.threshold[tree, leaf] = feature_and_bin
            splits = Splits(*map(np.hstack, zip(splits, level)))
            leaf_values = leaf_values.repeat(2, axis=1)
            leaf_values[tree, 2 * leaf], leaf_values[tree, 2 * leaf + 1] = left, right
        return splits, leaf_values

    def _with_histograms(self, roots: Splits, examples_fn: ExamplesFn) -> DataFrame:
        """Copy the blocks in one pass, adding a ``whole`` column with each block's root histograms for every tree."""
        unpack_blocks = self._unpacked
        n_bins = self.edges.shape[1]

        def add_root_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bins, numbers in unpack_blocks(batches):
                block = FeatureBlock(bins), FeatureRuns(bins, 1), numbers, np.empty(0)
                root_histograms = [
                    _block_histograms(
                        partial(examples_fn, tree), n_bins, roots.tree(tree), *block
                    )[1]
                    for tree in range(len(roots.feature))
                ]
                yield _serialize_block(bins, numbers).append_column(
                    "whole", pa.array([np.stack(root_histograms).tobytes()])
                )

        return checkpoint(
            self._blocks.mapInArrow(
                add_root_histograms, f"{_BLOCKS_SCHEMA}, whole binary"
            )
        )

    def _choices(
        self, blocks_df: DataFrame, splits: Splits, examples_fn: ExamplesFn
    ) -> pa.Table:
        """Find the best split of every non-empty leaf, and the mean labels of its two children, in one pass."""
        unpack_blocks, (n_features, n_bins) = self._unpacked, self.edges.shape
        n_trees = len(splits.feature)
        group_size = LEAVES_AT_ONCE
        buffer_size = BLOCKS_AT_ONCE

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_blocks = (
                (
                    FeatureBlock(bins),
                    FeatureRuns(bins, splits.n_leaves),
                    numbers,
                    np.frombuffer(root_histograms.as_py(), complex),
                )
                for batch in batches
                for (bins, numbers), root_histograms in zip(
                    unpack_blocks([batch]), batch["whole"]
                )
            )
            sums = np.zeros((splits.n_leaves, n_features, n_bins), complex)
            while buffered_blocks := list(islice(partition_blocks, buffer_size)):
                for tree in range(n_trees):
                    histogram_fn = partial(
                        _block_histograms,
                        partial(examples_fn, tree),
                        n_bins,
                        splits.tree(tree),
                    )
                    is_active = np.zeros(splits.n_leaves, bool)
                    records = []
                    for *block, root_histograms in buffered_blocks:
                        active_leaves, block_sums = histogram_fn(
                            *block, root_histograms.reshape(n_trees, -1)[tree]
                        )
                        sums[active_leaves] += block_sums
                        is_active[active_leaves] = True
                    for first_leaf in np.unique(
                        np.flatnonzero(is_active) // group_size * group_size
                    ):
                        group_sums = sums[
                            leaves := first_leaf
                            + np.flatnonzero(
                                is_active[first_leaf : first_leaf + group_size]
                            )
                        ]
                        nonempty_mask, sums[leaves] = group_sums.real > 0, 0
                        packed = (
                            array.tobytes()
                            for array in (
                                leaves,
                                np.packbits(nonempty_mask),
                                group_sums[nonempty_mask],
                            )
                        )
                        records += (
                            [(tree, first_leaf, *packed)] if nonempty_mask.any() else []
                        )
                    if records:
                        yield pa.record_batch(
                            list(zip(*records)),
                            ["tree", "first", "leaves", "touched", "sums"],
                        )

        def find_best_splits(group: pa.Table) -> pa.Table:
            leaves_by_partial = [
                np.frombuffer(leaves.as_py(), np.intp) for leaves in group["leaves"]
            ]
            leaves = np.unique(np.concatenate(leaves_by_partial))
            sums = np.zeros((len(leaves), n_features, n_bins), complex)
            for partial_leaves, packed_mask, packed_sums in zip(
                leaves_by_partial, group["touched"], group["sums"]
            ):
                partial_sums = np.zeros(
                    len(partial_leaves) * n_features * n_bins, complex
                )
                nonempty_mask = np.unpackbits(
                    np.frombuffer(packed_mask.as_py(), np.uint8),
                    count=len(partial_sums),
                ).view(bool)
                partial_sums[nonempty_mask] = np.frombuffer(
                    packed_sums.as_py(), complex
                )
                sums[leaves.searchsorted(partial_leaves)] += partial_sums.reshape(
                    -1, n_features, n_bins
                )
            has_rows = sums[:, 0].any(axis=1)
            leaves, left_sums = (
                leaves[has_rows],
                np.cumsum(sums[has_rows], axis=-1)[None],
            )
            child_sums = np.stack([left_sums, left_sums[..., -1:] - left_sums])
            candidates = np.broadcast_to(np.arange(n_bins), left_sums.shape)
            best_splits, child_means = Splits.roots(1).deepened(
                candidates, child_sums.real, child_sums.imag
            )
            return pa.table(
                {
                    "tree": np.full(len(leaves), group["tree"][0].as_py()),
                    "leaf": leaves,
                    "feature": best_splits.feature[0].astype(np.int64),
                    "bin": np.minimum(best_splits.threshold[0], n_bins - 1).astype(
                        np.int64
                    ),
                    "left": child_means[0, ::2],
                    "right": child_means[0, 1::2],
                }
            )

        partials_df = blocks_df.mapInArrow(
            compute_histograms,
            "tree long, first long, leaves binary, touched binary, sums binary",
        )
        return (
            partials_df.groupBy("tree", "first")
            .applyInArrow(find_best_splits, _BEST_SPLITS_SCHEMA)
            .toArrow()
        )
