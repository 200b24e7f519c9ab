"""Spark session utilities: shared scratch space, reliable checkpoints and concurrent actions."""

import atexit
import posixpath
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12
PARQUET_CODEC = "zstd"
# Spark assigns a limited number of files to each task, so this bounds rows per task at any compression ratio.
ROWS_PER_SCRATCH_FILE = 250_000

_shared_folder_lock = threading.Lock()
# Memoized results, by key, for each DataFrame in an active :func:`cached_on_disk` block.
_derived_cache: dict[DataFrame, dict[Hashable, tuple]] = {}
# Shared views of each cached DataFrame. Their results are also memoized for as long as it stays cached.
_view_cache: dict[DataFrame, list[DataFrame]] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which is accessible to every executor.

    Only a local session may leave the setting unset. It then uses a temporary folder that is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_folder_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and posixpath.normpath(
            urlparse(configured_dir).path or "/"
        ) not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="loadshape-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint`, but uses Parquet: smaller and much faster to scan, though partitioning is lost."""
    return materialize_at(df, new_scratch_path(df.sparkSession, prefix))


def materialize_at(df: DataFrame, folder: str) -> DataFrame:
    """Like :func:`materialize`, but writes to ``folder``, which must not exist yet."""
    df.write.option("maxRecordsPerFile", ROWS_PER_SCRATCH_FILE).parquet(
        folder, compression=PARQUET_CODEC
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` in columnar format on executor disks within the block, preserving partitioning and order.

    A checkpoint has to be deserialized row by row, which is slow for data that is scanned many times. A nested block
    for the same DataFrame reuses the cache and leaves unpersisting to the outer block.
    """
    cached_df = df.select("*")
    for candidate in (df, cached_df):
        if candidate.storageLevel != StorageLevel.NONE:
            yield candidate
            return
    cached_df.persist(StorageLevel.DISK_ONLY)
    _derived_cache[cached_df] = {}
    try:
        yield cached_df
    finally:
        for registered_df in (cached_df, *_view_cache.pop(cached_df, ())):
            del _derived_cache[registered_df]
        cached_df.unpersist()


def get_or_compute(df: DataFrame, key: Hashable, compute: Callable[[], T]) -> T:
    """Return the result of ``compute``, memoized by ``key`` if ``df`` is cached by :func:`cached_on_disk`."""
    lock, get_result = _derived_cache.get(df, {}).setdefault(
        key, (threading.Lock(), cache(compute))
    )
    with lock:
        return get_result()


def shared_view(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df``. Under :func:`cached_on_disk`, callers share the view and its memoized results."""

    def create_and_register_view() -> DataFrame:
        view_df = transform(df)
        if df in _derived_cache:
            _derived_cache[view_df] = {}
            _view_cache.setdefault(df, []).append(view_df)
        return view_df

    return get_or_compute(df, transform, create_and_register_view)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
