"""Incrementally update any merged table in :mod:`loadshape.plans.tables` from its input streams.

No watermark is used, because corrections can arrive weeks late and must still be applied. To avoid unbounded state,
there is no state store either: each micro-batch is merged with the stored data for the partitions it affects.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadshape.plans.merging import MergedTable
from loadshape.streaming.batches import follow


def start_merge_stream(
    table: MergedTable,
    streams: Mapping[str, DataFrame],
    publish_changes: bool = False,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into ``table``. ``streams`` is keyed by the table's input names.

    With ``publish_changes``, each batch also writes its inserted and updated rows to ``changes/load=<batch>`` under
    the table's directory, as a change feed for consumers that don't want to reread the table.
    """
    return follow(
        streams,
        partial(table.apply, publish_changes=publish_changes),
        f"{table.folder}/progress",
        trigger_interval,
    )
