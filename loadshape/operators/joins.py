"""Join helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def skew_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a skewed key of ``df`` across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on its
    partitioning. Neither holds next to an aggregation on the same keys, the usual case here. An extra join key, derived
    from the first, gives the join its own shuffles. It is a single bit, because a full hash would not compress. Spark
    still broadcasts a side that is small enough.
    """
    key = on[0]
    left_types = dict(df.dtypes)
    right_types = dict(other.dtypes)
    right_key = (
        key
        if right_types[key] == left_types[key]
        else F.col(key).try_cast(left_types[key])
    )
    left = df.withColumn("own_key", F.hash(key).bitwiseAND(1))
    right = other.withColumn("own_key", F.hash(right_key).bitwiseAND(1))
    return left.join(right, [*on, "own_key"], how).drop("own_key")


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], n_lookup_rows: int
) -> DataFrame:
    """Join a narrow lookup table with a known row count. Broadcast it if small, otherwise use :func:`skew_join`."""
    return (
        df.join(F.broadcast(lookup), list(on))
        if n_lookup_rows <= MAX_BROADCAST_ROWS
        else skew_join(df, lookup, on)
    )
