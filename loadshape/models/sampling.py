"""Small seeded samples for model initialisation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.models.base import as_matrix
from loadshape.operators.splits import row_hash

_HASH_RANGE = 2**62
_OVERSAMPLING_FACTOR = 4


def sample_rows(df: DataFrame, size: int, seed: int) -> np.ndarray:
    """Sample up to ``size`` distinct rows from a numeric table, independently of row order and partitioning.

    The rows with the lowest hashes are selected. An approximate distinct count sets a hash threshold, so only a small
    multiple of ``size`` rows pass the filter.
    """
    numeric_df = df.select([F.col(name).cast("double") for name in df.columns])
    hashed_df = numeric_df.withColumn(
        "hash", F.pmod(row_hash(numeric_df, seed), F.lit(_HASH_RANGE))
    )
    n_distinct = hashed_df.agg(F.approx_count_distinct("hash")).first()[0]
    if not n_distinct:
        raise ValueError("there are no rows to learn from")
    hash_threshold = min(
        _HASH_RANGE, _HASH_RANGE * _OVERSAMPLING_FACTOR * (size + 10) // n_distinct
    )
    sample_df = (
        hashed_df.filter(F.col("hash") < hash_threshold)
        .distinct()
        .orderBy("hash", *numeric_df.columns)
        .limit(size)
    )
    return as_matrix(sample_df.drop("hash").toArrow().columns).T
