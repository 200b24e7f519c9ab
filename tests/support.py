"""Shared test helpers."""

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loadshape.queries import sql

day = dt.date.fromisoformat
timestamp = dt.datetime.fromisoformat


def run_statement(tables: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(tables).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats cast to float32 so rounding error does not affect row order."""
    exact_keys = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    float_keys = {
        name: table[name].cast(pa.float32())
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = sort_for_comparison(actual), sort_for_comparison(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values, expected_values, tolerance, 1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.sql(
        f"SELECT explode(sequence(DATE '{start}', DATE '{end}')) AS sett_date"
    )


def data_files(folder: str) -> set[str]:
    """Return the relative paths of all Parquet files under a folder. Each write generates new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def write_lines(path: Path, lines: Sequence[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    mse = np.mean((actual - predicted) ** 2)
    return 1 - mse / np.var(actual) if np.ptp(actual) else float(mse == 0)


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit least squares on the unaggregated rows and return the intercept followed by the weights."""
    weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return np.array([y.mean() - x.mean(axis=0) @ weights, *weights])


def reference_svr_minimum(x: np.ndarray, y: np.ndarray, epsilon: float) -> float:
    """Minimise the linear SVR objective with the ellipsoid method, which is slow but only requires convexity."""
    scale = np.maximum(x.std(axis=0), 1)
    z = np.column_stack([np.ones(len(y)), (x - x.mean(axis=0)) / scale])
    penalty = np.array([0, *scale**-2])
    weights = np.zeros(8)
    shape_matrix = 100 * np.eye(8)
    min_objective = np.inf
    n = 8
    for _ in range(2500):
        residuals = y - z @ weights
        min_objective = min(
            min_objective,
            penalty @ weights**2 / 2 + np.maximum(np.abs(residuals) - epsilon, 0).sum(),
        )
        subgradient = penalty * weights - z.T @ (
            np.sign(residuals) * (np.abs(residuals) > epsilon)
        )
        step = (
            shape_matrix
            @ subgradient
            / np.sqrt(subgradient @ shape_matrix @ subgradient)
        )
        weights = weights - step / (n + 1)
        shape_matrix = (
            n**2 / (n**2 - 1) * (shape_matrix - 2 / (n + 1) * np.outer(step, step))
        )
    return min_objective


def nearest_by_brute_force(
    x: np.ndarray, y: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return each query's third-neighbour distance (row 0) and 3-NN mean label (row 1), or NaN if it has missing features."""
    result = np.full((2, len(queries)), np.nan)
    for index in np.flatnonzero(~np.isnan(queries).any(axis=1)):
        sq_distances = np.sum((x - queries[index]) ** 2, axis=1)
        candidates = np.flatnonzero(
            sq_distances <= np.partition(sq_distances, min(2, len(y) - 1))[:3].max() + 1
        )
        nearest = candidates[
            np.lexsort((y[candidates], sq_distances[candidates].round(6)))[:3]
        ]
        result[:, index] = np.sqrt(sq_distances[nearest[-1]]), y[nearest].mean()
    return result


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
