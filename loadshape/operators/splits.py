"""Seeded train, validation and test splits of exact sizes, without a single-partition sort."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loadshape.operators.joins import lookup_join
from loadshape.runtime import create_small_df, materialize

SPLITS = TRAIN, VAL, TEST = "train", "val", "test"
SEED = 42

ROWS_PER_TASK = 125_000
BUCKETS_PER_TASK = 8
MIN_BUCKETS, MAX_BUCKETS = 2**8, 2**18
COPIES_PER_RUN = 10_000
# Training partitions come in multiples of LEARNING_WAVE and hold up to MAX_TASK_GROWTH times the usual row count.
LEARNING_WAVE, MAX_TASK_GROWTH = 6, 16


@dataclass(frozen=True)
class SplitSettings:
    """Split ratios, the number of cross-validation folds within the train set, and the random seed.

    The output has one partition per ``rows_per_task`` rows. For training, :func:`training_task_count` caps that count.
    """

    train: float = 0.6
    val: float = 0.2
    test: float = 0.2
    folds: int = 10
    seed: int = SEED
    rows_per_task: int = ROWS_PER_TASK

    def __post_init__(self) -> None:
        ratios = (self.train, self.val, self.test)
        if min(ratios) < 0 or not math.isclose(sum(ratios), 1):
            raise ValueError(
                f"split ratios must not be negative and must add up to 1: {ratios}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.folds}"
            )

    def cuts(self, n_rows: int) -> tuple[int, int]:
        """Return the exclusive end ranks of the train and validation sets, avoiding floating-point error."""
        train, val = (
            Fraction(ratio).limit_denominator(10**6) for ratio in (self.train, self.val)
        )
        return math.floor(train * n_rows), math.floor((train + val) * n_rows)


def row_hash(df: DataFrame, seed: int) -> Column:
    """Return a seeded hash of all columns. Doubles are cast to float to ignore noise in their low-order bits."""
    fields = [
        F.col(f.name).cast("float") if isinstance(f.dataType, DoubleType) else f.name
        for f in df.schema
    ]
    return F.xxhash64(F.lit(seed), *fields)


def _explode_duplicates(row_counts: DataFrame) -> DataFrame:
    """Explode each row into ``n_copies`` rows indexed by ``copy``. Large groups are chunked across tasks to avoid skew."""
    n_copies = F.col("n_copies")
    start = F.col("start")
    small_groups = row_counts.filter(n_copies <= COPIES_PER_RUN).withColumn(
        "start", F.lit(0).cast("long")
    )
    large_groups = row_counts.filter(n_copies > COPIES_PER_RUN).withColumn(
        "start", F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(COPIES_PER_RUN)))
    )
    chunks = small_groups.unionByName(
        large_groups.repartition(
            row_counts.sparkSession.sparkContext.defaultParallelism,
            *large_groups.columns,
        )
    )
    copy_indices = F.sequence(start, F.least(start + COPIES_PER_RUN, n_copies) - 1)
    return chunks.withColumn("copy", F.explode(copy_indices)).drop("n_copies", "start")


def training_task_count(n_partitions: int) -> int:
    """Return the number of tasks per training pass for data that would normally fill ``n_partitions``.

    Each task emits statistics for every node of every tree regardless of its row count, so small tasks shuffle far more
    than they read. The count is independent of cluster size, because bootstrap samples depend on the partitioning.
    """
    return min(
        n_partitions,
        LEARNING_WAVE * math.ceil(n_partitions / (LEARNING_WAVE * MAX_TASK_GROWTH)),
    )


def shuffle(
    df: DataFrame,
    seed: int = SEED,
    rows_per_task: int = ROWS_PER_TASK,
    for_learning: bool = False,
) -> tuple[DataFrame, int]:
    """Add ``shuffle_rank``, a seeded random permutation of 0 to n - 1, and return the result with the row count n.

    Rows are ordered by a hash of their values and duplicate index, so the ranks and output partitions are independent
    of input order and partitioning. Rows are ranked within hash buckets, offset by the total size of preceding buckets.
    Only the bucket sizes, at most ``MAX_BUCKETS`` values, are collected and broadcast. ``for_learning`` uses fewer
    partitions for a large table without changing the ranks: see :func:`training_task_count`.
    """
    row_counts = materialize(
        df.groupBy(df.columns).agg(F.count("*").alias("n_copies")), "distinct-rows"
    )
    n_rows = row_counts.agg(F.sum("n_copies")).first()[0] or 0
    n_partitions = min(MAX_BUCKETS, max(2, math.ceil(n_rows / rows_per_task)))
    n_buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, BUCKETS_PER_TASK * n_partitions))
    if for_learning:
        n_partitions = training_task_count(n_partitions)
    exploded = _explode_duplicates(row_counts)
    hash_col = row_hash(exploded, seed)
    bucket = F.pmod(hash_col, F.lit(n_buckets))

    bucket_sizes = dict(sorted(exploded.groupBy(bucket).count().collect()))
    bucket_offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    # List the bucket first: Spark sorts fastest on the leading key, and the partition ID is constant within a task.
    bucket_window = Window.partitionBy("bucket", "partition").orderBy(
        "hash", *exploded.columns
    )
    # Hashes don't compress, so recompute them after repartitioning instead of shuffling them.
    ranked = (
        exploded.withColumn("partition", (bucket % n_partitions).cast("int"))
        .repartitionById(n_partitions, "partition")
        .withColumns({"hash": hash_col, "bucket": bucket})
        .withColumn("position", F.row_number().over(bucket_window) - 1)
        .join(
            F.broadcast(
                create_small_df(
                    df.sparkSession, bucket_offsets, "bucket long, start long"
                )
            ),
            "bucket",
        )
    )
    return (
        ranked.select(
            *df.columns, (F.col("start") + F.col("position")).alias("shuffle_rank")
        ),
        n_rows,
    )


def _assign_split(train_end: int, val_end: int) -> Column:
    rank = F.col("shuffle_rank")
    return F.when(rank < train_end, TRAIN).when(rank < val_end, VAL).otherwise(TEST)


def _assign_fold(n_train: int, n_folds: int) -> Column:
    rank = F.col("shuffle_rank")
    fold_size, remainder = divmod(n_train, n_folds)
    fold = F.greatest(
        F.floor(rank / (fold_size + 1)), F.floor((rank - remainder) / fold_size)
    )
    return F.when(rank < n_train, fold.cast("int"))


def split(
    df: DataFrame, settings: SplitSettings = SplitSettings(), for_learning: bool = False
) -> DataFrame:
    """Add ``shuffle_rank``, ``split`` and ``fold``.

    Folds are contiguous ranges of train ranks, with any remainder spread over the first folds. Rows from the same day
    can appear in all three sets, and this leakage inflates scores. Use :func:`assign_splits_by_date` to avoid it.
    """
    ranked, n_rows = shuffle(df, settings.seed, settings.rows_per_task, for_learning)
    train_end, val_end = settings.cuts(n_rows)
    if train_end < settings.folds:
        raise ValueError(
            f"{train_end} train rows are too few for {settings.folds} folds"
        )
    return ranked.withColumns(
        {
            "split": _assign_split(train_end, val_end),
            "fold": _assign_fold(train_end, settings.folds),
        }
    )


def assign_splits_by_date(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign ``split`` by date, so that a day's peak and weather cannot leak from training into a holdout set."""
    dates, n_dates = shuffle(df.select("sett_date").distinct(), settings.seed)
    date_splits = dates.select(
        "sett_date", _assign_split(*settings.cuts(n_dates)).alias("split")
    )
    return lookup_join(df, date_splits, ["sett_date"], n_dates).select(
        *df.columns, "split"
    )
