"""Partitioned Parquet tables with idempotent writes, so any job can be safely interrupted and rerun.

Each write overwrites only its target partitions. The output is plain Parquet and works with any Parquet
reader.
"""

import datetime as dt
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadshape.runtime import PARQUET_CODEC, checkpoint, run_concurrently
from loadshape.sources.folders import FileSystem

Grain = Literal["month", "day"]
LoadId = str | int
# A partition path relative to the table root, e.g. "month=2018-01-01/bucket=3".
PartitionKey = str

# Writes to more partitions than this are rebalanced first, trading a shuffle for fewer small files.
FILES_PER_TASK = 4


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint of ``df`` that is independent of row order."""
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.col(name).isNull())
    ]
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def format_load_id(load_id: LoadId) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", str(load_id)):
        raise ValueError(
            f"a load id names a folder, so use only letters, digits, '.', '_' and '-': {load_id!r}"
        )
    return str(load_id)


def with_load_id(df: DataFrame, load_id: LoadId) -> DataFrame:
    return df.withColumn("load", F.lit(format_load_id(load_id)))


def partition_key_expr(columns: Sequence[str]) -> Column:
    """Build an expression for each row's partition key. ``columns`` must hold dates, numbers or load IDs."""
    return F.concat_ws(
        "/",
        *(F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in columns),
    )


def collect_partition_keys(df: DataFrame, columns: Sequence[str]) -> set[PartitionKey]:
    """Return the distinct partition keys in ``df``."""
    return {
        key
        for (key,) in df.select(*columns)
        .distinct()
        .select(partition_key_expr(columns))
        .collect()
    }


def read_partitions(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    cells: Iterable[PartitionKey] | None = None,
) -> DataFrame:
    """Read a partitioned table. If ``cells`` is given, read only those partitions without listing the others."""
    fs = FileSystem(spark, table_path)
    requested_paths = (
        [table_path]
        if cells is None
        else [f"{table_path}/{key}" for key in sorted(cells)]
    )
    if not fs.exists(table_path) or not (
        paths := list(filter(fs.exists, requested_paths))
    ):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*paths)
        .select(schema.names)
    )


def replace_cells(
    df: DataFrame,
    table_path: str,
    columns: Sequence[str],
    cells: Iterable[PartitionKey] = (),
) -> None:
    """Overwrite the partitions present in ``df``, and truncate any partition in ``cells`` that receives no rows."""
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, table_path)
    old_files = (
        {key: fs.any_file(f"{table_path}/{key}") for key in cells}
        if fs.exists(table_path)
        else {}
    )
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        table_path, "overwrite", list(columns), PARQUET_CODEC
    )

    def truncate_partition(key: PartitionKey) -> None:
        create_empty_df(spark, df.drop(*columns).schema).write.parquet(
            f"{table_path}/{key}", "overwrite"
        )

    run_concurrently(
        spark,
        [
            partial(truncate_partition, key)
            for key, file in old_files.items()
            if file and fs.exists(file)
        ],
    )


def write_load_partition(df: DataFrame, table_path: str, load_id: LoadId) -> None:
    """Overwrite the partition for ``load_id`` with ``df``, e.g. to store that load's rejected records."""
    replace_cells(with_load_id(df, load_id), table_path, ["load"], [f"load={load_id}"])


@dataclass(frozen=True)
class _DatePartitionedStore:
    spark: SparkSession
    folder: str
    schema: StructType
    date_column: str = "sett_date"
    grain: Grain = "month"

    @property
    def partition_column(self) -> str:
        return "month" if self.grain == "month" else self.date_column

    def partition_of(self, day: dt.date) -> str:
        """Return the partition value for ``day``: the first date of its partition, in ISO format."""
        return (day.replace(day=1) if self.grain == "month" else day).isoformat()

    def partitions(self) -> set[str]:
        """Return the values of all existing partitions."""
        return {path.rsplit("=", 1)[1] for path in self._matching(self._cell("*"))}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, read only those without listing files in the others."""
        partition_keys = None if partitions is None else map(self._cell, partitions)
        return read_partitions(self.spark, self.folder, self.schema, partition_keys)

    def _cell(self, partition: str) -> PartitionKey:
        return f"{self.partition_column}={partition}"

    def _matching(self, pattern: str) -> list[str]:
        return FileSystem(self.spark, self.folder).matching(f"{self.folder}/{pattern}")

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("month", F.trunc(self.date_column, "month"))
            if self.grain == "month"
            else df
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce few files and large ones are split across tasks."""
        return self._partitioned(df).hint("rebalance", self.partition_column)


class DatePartitionedTable(_DatePartitionedStore):
    """A table partitioned by month or day on a single date column."""

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] = (),
        order_by: Sequence[str] = (),
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``.

        ``partitions`` lists all target partitions, if known. Any that receive no rows are truncated.
        ``complete`` adds columns after sorting or rebalancing, which keeps those columns out of the shuffle.
        """
        output_df = self._arranged(
            df if complete else df.select(self.schema.names), len(partitions), order_by
        )
        if complete:
            output_df = self._partitioned(complete(output_df).select(self.schema.names))
        replace_cells(
            output_df, self.folder, [self.partition_column], map(self._cell, partitions)
        )

    def _arranged(
        self, df: DataFrame, n_partitions: int, order_by: Sequence[str]
    ) -> DataFrame:
        if order_by:
            # Checkpoint because sorting scans its input twice. The partition ID tiebreaker spreads hot keys over tasks.
            salted_df = checkpoint(
                self._partitioned(df).withColumn("_origin", F.spark_partition_id())
            )
            return salted_df.orderBy(self.partition_column, *order_by, "_origin").drop(
                "_origin"
            )
        return (
            self._partitioned(df)
            if 0 < n_partitions <= FILES_PER_TASK
            else self._balanced(df)
        )


class LoadLog(_DatePartitionedStore):
    """A table partitioned by month or day, then by load ID."""

    def record(self, df: DataFrame, load_id: LoadId) -> None:
        """Replace all rows stored for ``load_id`` with ``df``. The write is idempotent."""
        load_df = with_load_id(self._balanced(df.select(self.schema.names)), load_id)
        replace_cells(
            load_df,
            self.folder,
            [self.partition_column, "load"],
            self.cells_of_load(load_id),
        )

    def touched_by(self, load_id: LoadId) -> set[str]:
        """Return the date partitions that the given load wrote to."""
        paths = self._matching(f"{self._cell('*')}/load={load_id}")
        return {path.rsplit("/", 1)[0].rsplit("=", 1)[1] for path in paths}

    def cells_of_load(self, load_id: LoadId) -> set[PartitionKey]:
        return {
            f"{self._cell(partition)}/load={load_id}"
            for partition in self.touched_by(load_id)
        }


def save_partitioned_run(
    df: DataFrame,
    table_path: str,
    run_date: dt.date,
    column: str,
    partition_values: Sequence[str],
) -> DataFrame:
    """Like :func:`save_run`, but subpartitioned by ``column``, whose possible values are ``partition_values``."""
    partition_keys = [
        f"run_date={run_date}/{column}={value}" for value in partition_values
    ]
    replace_cells(
        df.withColumn("run_date", F.lit(run_date)),
        table_path,
        ["run_date", column],
        partition_keys,
    )
    return read_partitions(df.sparkSession, table_path, df.schema, partition_keys)


def save_run(
    df: DataFrame, table_path: str, run_date: dt.date, order_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the ``run_date`` partition with ``df`` and return the rows read back from storage."""
    dated_df = df.withColumn("run_date", F.lit(run_date))
    table = DatePartitionedTable(
        df.sparkSession, table_path, dated_df.schema, "run_date", "day"
    )
    partitions = [table.partition_of(run_date)]
    table.replace(dated_df, partitions, order_by)
    return table.read(partitions).drop("run_date")
