"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts values in log-scale
buckets and refines only the buckets that contain a target rank, until they are small enough to sort. Each task
processes a bounded number of rows per group, and only counts are shuffled unless the number of groups is very large.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.operators.joins import lookup_join, skew_join
from loadshape.runtime import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
WHISKER_IQR_FACTOR = 1.5
MAX_SORT_VALUES = 1_000_000

# The finest bucket spans a factor of 1 + 2**-40, or at most 2**13 doubles. Each coarser bucket holds 2**16 finer ones.
_FINEST_BITS = 40
_DROPPED_BITS = (32, 16, 0)
# Makes the logarithm of every positive double positive, so that the scale can be mirrored for negative values.
_LOG_OFFSET = 750


def _monotonic_key(value: Column) -> Column:
    """Return an integer key that is non-decreasing in ``value``."""
    magnitude = F.coalesce(F.log(F.abs(value)) + _LOG_OFFSET, F.lit(0.0))
    return F.floor(F.signum(value) * magnitude * 2.0**_FINEST_BITS)


def _quantile_rank(quantile: float) -> Column:
    return (F.col("n_rows") - 1) * float(quantile)


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("size"))


def _with_rank_offsets(buckets: DataFrame) -> DataFrame:
    """Advance ``below`` from the parent bucket's rank offset to each bucket's own rank offset."""
    parent_window = (
        Window.partitionBy("group", "parent")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return buckets.withColumn(
        "below", F.col("below") + F.sum("size").over(parent_window) - F.col("size")
    )


def _bucket_size_aggs() -> list[Column]:
    """Return aggregates for a bucket's row count and an upper bound on its distinct count."""
    n_values = F.when(F.min("value") == F.max("value"), 1).otherwise(F.count("*"))
    return [F.count("*").alias("size"), n_values.alias("n_values")]


def _top_level_buckets(values: DataFrame) -> DataFrame:
    buckets = values.groupBy("group", "parent", "cell").agg(
        *_bucket_size_aggs(), F.sum("value").alias("total")
    )
    group_window = Window.partitionBy("group", "parent")
    n_rows = F.sum("size").over(group_window)
    return buckets.withColumns(
        {
            "n_rows": n_rows,
            "mean": F.sum("total").over(group_window) / n_rows,
            "below": F.lit(0),
        }
    )


def _child_buckets(values: DataFrame) -> DataFrame:
    return values.groupBy("group", "parent", "cell", "n_rows", "mean", "below").agg(
        *_bucket_size_aggs()
    )


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: Column | str,
    quantiles: Mapping[str, float],
    max_sort_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Return ``n_rows``, ``mean`` and one column per named quantile for each group, using linear interpolation.

    Null and NaN values are ignored. ``df`` is scanned two to four times, so pass a stored or checkpointed table.
    """
    if not all(0 <= quantile <= 1 for quantile in quantiles.values()):
        raise ValueError(f"quantiles lie between 0 and 1: {dict(quantiles)}")
    value_col = (F.col(value) if isinstance(value, str) else value).cast("double")
    # Pack the grouping columns into a struct to make joins on them null-safe.
    values = df.select(
        F.struct(*by or [F.lit(0)]).alias("group"), value_col.alias("value")
    ).dropna(subset=["value"])
    keyed = values.withColumn("position", _monotonic_key(F.col("value")))
    ranks = [
        round_fn(_quantile_rank(quantile))
        for quantile in quantiles.values()
        for round_fn in (F.floor, F.ceil)
    ]

    candidates = keyed.withColumn("parent", F.lit(0))
    aggregate_buckets = _top_level_buckets
    for dropped_bits in _DROPPED_BITS:
        bucket = F.shiftright("position", dropped_bits)
        buckets = _with_rank_offsets(
            aggregate_buckets(candidates.withColumn("cell", bucket))
        )
        target_buckets = checkpoint(
            buckets.filter(reduce(operator.or_, map(_contains_rank, ranks)))
        )
        n_targets, n_oversized = target_buckets.agg(
            F.count("*"), F.count_if(F.col("n_values") > max_sort_values)
        ).first()
        parents = target_buckets.select(
            "group", F.col("cell").alias("parent"), "n_rows", "mean", "below"
        )
        candidates = lookup_join(
            keyed.withColumn("parent", bucket), parents, ["group", "parent"], n_targets
        )
        aggregate_buckets = _child_buckets
        if not n_oversized:
            break

    def interpolate(quantile: float) -> Column:
        rank = _quantile_rank(quantile)
        lower, upper = (
            F.max(F.when(_contains_rank(round_fn(rank)), F.col("cell")))
            for round_fn in (F.floor, F.ceil)
        )
        return F.when(lower == upper, lower).otherwise(
            lower + (upper - lower) * (rank - F.floor(rank))
        )

    # In the final pass, each distinct value gets its own bucket.
    result = (
        _with_rank_offsets(
            _child_buckets(candidates.withColumn("cell", F.col("value")))
        )
        .groupBy("group", "n_rows", "mean")
        .agg(
            *(interpolate(quantile).alias(name) for name, quantile in quantiles.items())
        )
    )
    return result.select(
        *(F.col("group")[name].alias(name) for name in by), "n_rows", "mean", *quantiles
    )


def box_stats(df: DataFrame, by: Sequence[str], value: Column | str) -> DataFrame:
    """Return box plot statistics per group: exact quartiles, whiskers within 1.5 IQR, and the outlier count."""
    value_col = (F.col(value) if isinstance(value, str) else value).cast("double")
    values = checkpoint(
        df.select(
            F.struct(*by or [F.lit(0)]).alias("box"), value_col.alias("value")
        ).dropna()
    )
    max_whisker_length = WHISKER_IQR_FACTOR * (F.col("q75") - F.col("q25"))
    is_inlier = F.col("value").between(
        F.col("q25") - max_whisker_length, F.col("q75") + max_whisker_length
    )
    stats = (
        skew_join(values, exact_quantiles(values, ["box"], "value", QUARTILES), ["box"])
        .groupBy("box", "n_rows", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )
    return stats.select(
        *(F.col("box")[name].alias(name) for name in by), *stats.columns[1:]
    )
