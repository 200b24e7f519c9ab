"""Overwrite partitions of several plain Parquet tables in a single journaled commit.

Rewriting a partition from its own rows would lose data if the job failed between the delete and the write. Each change
is therefore fully staged under ``_pending`` before it is copied into the tables. A failure during staging leaves the
tables unchanged. After a later failure, the next job on the folder completes the commit.
"""

import json
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadshape.runtime import run_concurrently, materialize_at
from loadshape.sources import store
from loadshape.sources.folders import FileSystem

# Shuffle by partition only when it avoids many small files: above this partition count or below this size in bytes.
MAX_DIRECT_CELLS, MIN_DIRECT_BYTES = 64, 2**18


class StagedChange:
    """A pending change: replacement data for table partitions, and named metadata values (``notes``) to persist."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.tables: dict[str, dict] = {}
        self.notes: dict[str, Any] = {}

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_columns: Sequence[str],
        partitions: Collection[store.PartitionKey],
    ) -> DataFrame:
        """Stage ``df`` to overwrite the given ``partitions`` of ``table``, and return the staged copy."""
        staged_df = self.keep(table, df)
        self.tables[table] = {
            "schema": df.schema.toDDL(),
            "columns": list(partition_columns),
            "cells": sorted(partitions),
        }
        return staged_df

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the staging folder for the lifetime of this change."""
        return materialize_at(df, f"{self.folder}/{name}")


class Journal:
    """Write-ahead log for the tables under ``folder``. Use one writer at a time, and :meth:`recover` before reading."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark, folder)

    def note(self, name: str) -> Any:
        """Return the last committed value of a metadata entry, or ``None`` if it was never set."""
        path = f"{self.folder}/_notes/{name}"
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage a change within the block and commit it if the block exits without an error."""
        staging_dir, cleanup = self._files.new_scratch(f"{self.folder}/_pending")
        try:
            yield (change := StagedChange(staging_dir))
        except Exception:
            cleanup()
            raise
        self._files.write_text(
            f"{staging_dir}/plan",
            json.dumps({"tables": change.tables, "notes": change.notes}),
        )
        self._files.write_text(f"{staging_dir}/ready", "")
        self._publish(staging_dir)
        cleanup()

    def recover(self) -> None:
        """Commit any fully staged change left by an interrupted job."""
        for marker in self._files.matching(f"{self.folder}/_pending/*/ready"):
            self._publish(marker.removesuffix("/ready"))

    def _publish(self, staging_dir: str) -> None:
        def publish_table(
            table: str, schema: str, columns: list[str], cells: list[store.PartitionKey]
        ) -> None:
            df = self.spark.read.schema(schema).parquet(f"{staging_dir}/{table}")
            if (
                not 0 < len(cells) <= MAX_DIRECT_CELLS
                or self._files.size(f"{staging_dir}/{table}") < MIN_DIRECT_BYTES
            ):
                df = df.hint("rebalance", *columns)
            store.replace_cells(df, f"{self.folder}/{table}", columns, cells)

        manifest = json.loads(self._files.read_text(f"{staging_dir}/plan"))
        run_concurrently(
            self.spark,
            [
                partial(publish_table, table, **entry)
                for table, entry in manifest["tables"].items()
            ],
        )
        for name, value in manifest["notes"].items():
            self._files.write_text(f"{self.folder}/_notes/{name}", json.dumps(value))
        self._files.rename(f"{staging_dir}/ready", f"{staging_dir}/done")
