"""Resolve duplicate, corrected and settled records to their current value.

Deduplication takes the maximum under a total order. This allows partial aggregation before the shuffle, even for skewed
keys, and makes the result independent of how the input is ordered or batched.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.columns import HALF_HOUR_KEYS, SERIES_KEYS


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the record with the greatest ``order_by`` values per key, compared left to right. Nulls rank lowest."""
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("winner"))
    return latest.select(*keys, "winner.*")


def current_demand(demand: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the latest published demand per series and half-hour, even if it is null."""
    current = get_latest_records(
        demand, [*keys, *HALF_HOUR_KEYS], ["date_publ", "dmd", "zone_code"]
    )
    return current.select(*keys, *HALF_HOUR_KEYS, "zone_code", "date_publ", "dmd")


def get_latest_peaks(peaks: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the latest published non-null peak per series and day."""
    order_by = ["date_publ", "fetched_on", "dmd_pk", "zone_code"]
    current = get_latest_records(
        peaks.filter(F.col("dmd_pk").isNotNull()), [*keys, "sett_date"], order_by
    )
    return current.select(
        *keys, "sett_date", "zone_code", "fetched_on", "date_publ", "dmd_pk"
    )


def apply_settled_demand(
    initial: DataFrame,
    settled: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    is_deduplicated: bool = False,
) -> DataFrame:
    """Upsert the latest non-null settled demand into the latest initial demand, and add the revision amount.

    Set ``is_deduplicated`` if both inputs come from :func:`current_demand` to skip the deduplication shuffle.
    """
    join_keys = [*keys, *HALF_HOUR_KEYS]

    def select_latest(df: DataFrame, alias: str) -> DataFrame:
        current = df if is_deduplicated else current_demand(df, keys)
        return current.select(*join_keys, F.struct("zone_code", "dmd").alias(alias))

    valid_settled = settled.filter(F.col("dmd").isNotNull())
    resolved = F.coalesce("final", "initial")
    return (
        select_latest(initial, "initial")
        .join(select_latest(valid_settled, "final"), join_keys, "full")
        .select(
            *join_keys,
            resolved["zone_code"].alias("zone_code"),
            resolved["dmd"].alias("dmd"),
            F.nvl2("final", F.lit("final"), F.lit("initial")).alias("origin"),
            F.col("initial.dmd").alias("initial_dmd"),
            (F.col("final.dmd") - F.col("initial.dmd")).alias("revision"),
        )
    )
