"""Test that operators that shuffle return the same rows after shuffle files are lost, as on executor failure."""

import threading
import time

import pytest

from loadshape.llm import queries

# Spark aborts a stage on its fourth failed attempt.
NUM_FAILURES = 3


def simulate_shuffle_loss(spark):
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_sequences,
        queries.archived_pages,
        queries.stored_token_ids,
        queries.repeated_passages,
        queries.near_duplicate_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, tables, query):
    start_time = time.monotonic()
    expected = sorted(query(spark, tables).collect(), key=repr)
    interval = (time.monotonic() - start_time) / (2 * NUM_FAILURES)
    failure_timers = [
        threading.Timer(interval * i, simulate_shuffle_loss, [spark])
        for i in range(1, NUM_FAILURES + 1)
    ]
    for timer in failure_timers:
        timer.start()
    try:
        result_df = query(spark, tables)
        assert sorted(result_df.collect(), key=repr) == expected
    finally:
        for timer in failure_timers:
            timer.cancel()
    simulate_shuffle_loss(spark)
    assert sorted(result_df.collect(), key=repr) == expected
