"""Exploratory statistics, and binned counts that replace scatter plots when there are too many points to draw.

Operators that need ranges or exact quartiles read their input more than once. Pass them a stored or checkpointed table.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.functions.numbers import TOLERANCE, bin_edge, equal_width_bin, pearson
from loadshape.operators.quantiles import QUARTILES, exact_quantiles

STATISTICS = ("n_rows", "mean", "std", "lowest", *QUARTILES, "highest")


def _to_struct_array(
    name_field: str, fields_by_name: dict[str, dict[str, Column]]
) -> Column:
    """Build an array with one struct per name, so that ``inline`` can unpivot a wide row of aggregates."""
    return F.array(
        [
            F.struct(
                F.lit(name).alias(name_field),
                *(value.alias(field) for field, value in fields.items()),
            )
            for name, fields in fields_by_name.items()
        ]
    )


def _cast_to_double(columns: Sequence[str]) -> dict[str, Column]:
    return {name: F.col(name).cast("double") for name in columns}


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Correlate each ``feature`` with ``target`` per group. Return null if either is constant within ``tolerance``."""
    y = F.col(target)
    numeric_cols = _cast_to_double(columns)
    fields = {
        name: {"n_rows": F.count("*"), "pearson": pearson(x, y, tolerance)}
        for name, x in numeric_cols.items()
    }
    return (
        df.groupBy(*by)
        .agg(_to_struct_array("feature", fields).alias("all"))
        .select(*by, F.inline("all"))
    )


def ranked_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Rank columns (``place``) by correlation with ``target``: descending, nulls last, ties broken by name."""
    corr = F.col("pearson")
    sort_key = F.struct(
        corr.isNull().alias("last"), (-corr).alias("descending"), "feature", corr
    )
    corr_df = correlations(df, columns, target, tolerance=0.0)
    sorted_df = corr_df.agg(F.sort_array(F.collect_list(sort_key)).alias("entries"))
    ranked_df = sorted_df.select(F.posexplode("entries").alias("index", "entry"))
    return ranked_df.select(
        "entry.feature", "entry.pearson", (F.col("index") + 1).alias("place")
    )


def _high_cardinality_quartiles(long_df: DataFrame) -> DataFrame:
    return exact_quantiles(long_df, ["col_name"], "value", QUARTILES).select(
        "col_name", *QUARTILES
    )


def _low_cardinality_quartiles(long_df: DataFrame) -> DataFrame:
    value_counts = long_df.dropna().groupBy("col_name", "value").count()
    quartiles = (
        F.percentile("value", q, F.col("count")).alias(name)
        for name, q in QUARTILES.items()
    )
    return value_counts.groupBy("col_name").agg(*quartiles)


def describe(
    df: DataFrame, columns: Sequence[str], few_valued: Collection[str] = ()
) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles.

    List known low-cardinality columns in ``few_valued`` to compute their quartiles from a single count by value.
    """
    numeric_cols = _cast_to_double(columns)
    quartile_dfs = []
    for is_low_cardinality, quartile_fn in (
        (False, _high_cardinality_quartiles),
        (True, _low_cardinality_quartiles),
    ):
        if subset := [
            name for name in columns if (name in few_valued) == is_low_cardinality
        ]:
            quartile_dfs.append(
                quartile_fn(
                    df.withColumns(numeric_cols).unpivot(
                        [], subset, "col_name", "value"
                    )
                )
            )
    quartiles = reduce(DataFrame.union, quartile_dfs)
    fields = {
        name: {
            "n_rows": F.count(x),
            "mean": F.avg(x),
            "std": F.stddev_samp(x),
            "lowest": F.min(x),
            "highest": F.max(x),
        }
        for name, x in numeric_cols.items()
    }
    stats = df.agg(_to_struct_array("col_name", fields).alias("all")).select(
        F.inline("all")
    )
    return stats.join(quartiles, "col_name", "left").select("col_name", *STATISTICS)


def statistics_to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`describe` to one row per column and statistic."""
    return wide_df.withColumns(_cast_to_double(STATISTICS)).unpivot(
        "col_name", list(STATISTICS), "statistic", "value"
    )


def statistics_to_wide(long_df: DataFrame) -> DataFrame:
    """Pivot the output of :func:`statistics_to_long` back to wide format."""
    wide_df = (
        long_df.groupBy("col_name")
        .pivot("statistic", list(STATISTICS))
        .agg(F.max("value"))
    )
    return wide_df.withColumn("n_rows", F.col("n_rows").cast("bigint"))


def approximate_quartiles(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], rank_error: float = 0.002
) -> DataFrame:
    """Compute exact count, min and max, and quartiles from a mergeable sketch, per group and column in one pass."""

    def summarise(x: Column) -> dict[str, Column]:
        estimates = F.percentile_approx(
            x, list(QUARTILES.values()), round(1 / rank_error)
        )
        quartiles = {name: estimates[index] for index, name in enumerate(QUARTILES)}
        return {
            "n_rows": F.count(x),
            "lowest": F.min(x),
            **quartiles,
            "highest": F.max(x),
        }

    fields = {name: summarise(x) for name, x in _cast_to_double(columns).items()}
    return (
        df.groupBy(*by)
        .agg(_to_struct_array("col_name", fields).alias("all"))
        .select(*by, F.inline("all"))
    )


def _ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    bounds = df.agg(
        *(F.array(F.min(x), F.max(x)) for x in _cast_to_double(columns).values())
    ).first()
    return {
        name: (low or 0.0, high or 0.0)
        for name, (low, high) in zip(columns, bounds, strict=True)
    }


def histogram(df: DataFrame, by: Sequence[str], column: str, bins: int) -> DataFrame:
    """Count rows per group in each non-empty ``bin`` of ``column``. All groups share the same equal-width bins."""
    low, high = _ranges(df, [column])[column]
    bin_index = F.col("bin")
    counts = df.groupBy(
        *by, equal_width_bin(F.col(column), low, high, bins).alias("bin")
    ).count()
    return counts.select(
        *by,
        bin_index,
        bin_edge(bin_index, low, high, bins).alias("bin_from"),
        bin_edge(bin_index + 1, low, high, bins).alias("bin_to"),
        F.col("count").alias("n_rows"),
    )


def density_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Compute a dense ``bins`` by ``bins`` 2D histogram, with each cell's lower edges and the ``total`` row count."""
    ranges = _ranges(df, [x, y])
    counts = df.groupBy(
        equal_width_bin(F.col(x), *ranges[x], bins).alias("x_bin"),
        equal_width_bin(F.col(y), *ranges[y], bins).alias("y_bin"),
    ).count()
    cell_id = F.col("id")
    grid = df.sparkSession.range(bins * bins).select(
        F.floor(cell_id / bins).cast("int").alias("x_bin"),
        (cell_id % bins).cast("int").alias("y_bin"),
    )
    return grid.join(counts, ["x_bin", "y_bin"], "left").select(
        "x_bin",
        "y_bin",
        bin_edge(F.col("x_bin"), *ranges[x], bins).alias("x_from"),
        bin_edge(F.col("y_bin"), *ranges[y], bins).alias("y_from"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
        F.lit(df.count()).cast("bigint").alias("total"),
    )


def pair_grids(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute a binned scatter matrix: a sparse 2D histogram per column pair, and a 1D histogram per column.

    Rows are pre-aggregated by all their bins, so only the distinct bin combinations are exploded into pairs.
    """
    ranges = _ranges(df, columns)
    bin_counts = df.groupBy(
        [equal_width_bin(F.col(c), *ranges[c], bins).alias(c) for c in columns]
    ).count()
    cells = [
        F.struct(
            F.lit(x).alias("x_name"),
            F.lit(y).alias("y_name"),
            F.col(x).alias("x_bin"),
            F.col(y).alias("y_bin"),
        )
        for x, y in combinations_with_replacement(columns, 2)
    ]
    return (
        bin_counts.select(F.inline(F.array(cells)), "count")
        .groupBy("x_name", "y_name", "x_bin", "y_bin")
        .agg(F.sum("count").alias("n_rows"))
    )
