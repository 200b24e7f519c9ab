"""Tests for queries with exact results but no SQL equivalent, checked against NumPy on SQL-generated inputs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loadshape.columns import FEATURES, LABEL
from loadshape.queries import exploration, fitting, training
from tests.support import assert_same_table, least_squares, reference_svr_minimum, r2

X = list(FEATURES)
HALF_HOUR_KEYS = ["series_id", "sett_date", "sett_period"]
FORECAST_KEYS = ["series_id", "type_fct", "sett_date", "sett_period"]


@pytest.fixture(scope="module")
def history(by_sql) -> pd.DataFrame:
    return by_sql("training_table").to_pandas()


def fit(pdf: pd.DataFrame) -> np.ndarray:
    return least_squares(pdf[X].to_numpy(), pdf[LABEL].to_numpy())


def predict(pdf: pd.DataFrame, coefficients: np.ndarray) -> pd.DataFrame:
    pred_coeff = coefficients[0] + pdf[X].to_numpy(float) @ coefficients[1:]
    return pdf.assign(pred_coeff=pred_coeff, pred_dmd=pred_coeff * pdf["dmd_pk"])


def compute_residuals(pdf: pd.DataFrame, coefficients) -> pd.Series:
    return pdf[LABEL] - predict(pdf, np.array(coefficients))["pred_coeff"]


def assert_same_rows(actual, expected: pd.DataFrame, columns: list[str]) -> None:
    actual_table = actual.toArrow()
    assert actual_table.column_names == columns
    schema = pa.schema([field.with_nullable(True) for field in actual_table.schema])
    assert_same_table(
        actual_table, pa.Table.from_pandas(expected, schema, preserve_index=False), 1e-7
    )


@pytest.fixture(scope="module")
def past_forecasts(by_sql, history) -> pd.DataFrame:
    forecasts = []
    for run_date, features_pdf in (
        by_sql("forecast_features").to_pandas().groupby("fetched_on")
    ):
        train_pdf = history[history["sett_date"] < run_date]
        coefficients = (
            fit(train_pdf)
            if train_pdf["sett_date"].nunique() >= 30
            else np.full(8, np.nan)
        )
        forecasts.append(predict(features_pdf, coefficients).assign(run_date=run_date))
    return pd.concat(forecasts)


def test_fit_linear(spark, tables, history):
    expected_r2 = 1 - np.mean(compute_residuals(history, fit(history)) ** 2) / history[
        LABEL
    ].var(ddof=0)
    expected = pd.DataFrame(
        {
            "term": ["intercept", *X],
            "coef": fit(history),
            "n_rows": len(history),
            "r2": expected_r2,
        }
    )
    assert_same_rows(fitting.fit_linear(spark, tables), expected, list(expected))


def test_fit_linear_per_series(spark, tables, history):
    fits = (
        fitting.fit_linear_per_series(spark, tables).toPandas().set_index("series_id")
    )
    assert len(fits) == history["series_id"].nunique()
    for series_id, series_pdf in history.groupby("series_id"):
        n_rows, coefs, mse, shared_mse = fits.loc[series_id]
        expected = [
            np.mean(compute_residuals(series_pdf, c) ** 2)
            for c in (coefs, fit(series_pdf), fit(history))
        ]
        assert [n_rows, mse, mse, shared_mse] == pytest.approx(
            [len(series_pdf), *expected], rel=1e-8, abs=1e-12
        )


def test_regularised_fits_report_metrics_consistent_with_coefficients(
    spark, tables, history
):
    ols_mse = np.mean(compute_residuals(history, fit(history)) ** 2)
    elastic_net = fitting.fit_elastic_net(spark, tables).toPandas()
    penalty = (
        0.5 * elastic_net["coef"][1:].abs().sum()
        + 0.25 * (elastic_net["coef"][1:] ** 2).sum()
    )
    assert list(elastic_net) == ["term", "coef", "objective", "n_rows"]
    assert elastic_net["objective"][0] == pytest.approx(
        np.mean(compute_residuals(history, elastic_net["coef"]) ** 2) / 2 + penalty
    )

    lasso = fitting.fit_lasso_cv(spark, tables).toPandas()
    assert list(lasso) == ["term", "coef", "alpha", "alpha_max", "mse"]
    assert ols_mse <= lasso["mse"][0] <= 1.01 * ols_mse

    ridge = fitting.fit_bayesian_ridge(spark, tables).toPandas()
    assert list(ridge) == ["term", "coef", "weight_precision", "noise_precision"]
    assert np.mean(compute_residuals(history, ridge["coef"]) ** 2) == pytest.approx(
        ols_mse, 0.01
    )
    assert 1 / ridge["noise_precision"][0] == pytest.approx(ols_mse, 0.01)


def test_fit_linear_svr(spark, tables, history):
    fits = fitting.fit_linear_svr(spark, tables).toPandas()
    assert list(fits) == ["variant", "term", "coef", "objective"] and len(fits) == 16
    for variant, epsilon in fitting.SVR_EPSILONS.items():
        variant_fit = fits[fits["variant"] == variant]
        objective = (variant_fit["coef"][1:] ** 2).sum() / 2 + (
            compute_residuals(history, variant_fit["coef"]).abs() - epsilon
        ).clip(0).sum()
        assert variant_fit["objective"].tolist() == pytest.approx([objective] * 8)
        assert objective <= 1.001 * reference_svr_minimum(
            history[X].to_numpy(), history[LABEL].to_numpy(), epsilon
        )


def test_fit_ransac(spark, tables, history):
    actual = fitting.fit_ransac(spark, tables).toPandas()
    assert list(actual) == [
        "term",
        "candidate_coef",
        "coef",
        "threshold",
        "n_rows",
        "n_inliers",
    ]
    threshold = (history[LABEL] - history[LABEL].median()).abs().median()
    inliers = history[
        compute_residuals(history, actual["candidate_coef"]).abs() <= threshold
    ]
    assert actual.iloc[0, 3:].tolist() == pytest.approx(
        [threshold, len(history), len(inliers)]
    )
    assert len(inliers) >= 0.45 * len(history)
    np.testing.assert_allclose(actual["coef"], fit(inliers), rtol=1e-7, atol=1e-12)


def test_split_rows(spark, tables, by_sql):
    split_df = training.split_rows(spark, tables)
    assert_same_table(
        split_df.drop("shuffle_rank", "split", "fold").toArrow(),
        by_sql("training_table"),
    )
    pdf = split_df.toPandas().sort_values("shuffle_rank")
    n_rows = len(pdf)
    assert pdf["shuffle_rank"].tolist() == list(range(n_rows))
    assert pdf.groupby("split", sort=False).size().cumsum().tolist() == [
        n_rows * 6 // 10,
        n_rows * 8 // 10,
        n_rows,
    ]
    assert pdf[["series_id", "doy", LABEL]].corrwith(
        pdf["shuffle_rank"]
    ).abs().max() < 4 / np.sqrt(n_rows)


def test_split_by_date(spark, tables, history):
    actual = training.split_by_date(spark, tables)
    expected = (
        history.groupby("sett_date")["series_id"]
        .agg(n_rows="size", n_series="nunique")
        .reset_index()
    )
    assert_same_rows(actual.drop("split"), expected, list(expected))
    sizes = dict(actual.groupBy("split").count().collect())
    n_dates = len(expected)
    assert (sizes["train"], sizes["train"] + sizes["val"]) == (
        n_dates * 6 // 10,
        n_dates * 8 // 10,
    )


def assert_near_rank(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate - 1e-9).sum() <= (quantile + relative_error) * len(
        values
    ) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - relative_error) * len(
        values
    ) - 1


def test_zone_quantiles_approx(spark, tables, history):
    actual = exploration.zone_quantiles_approx(spark, tables).collect()
    assert len(actual) == 3 * history["zone_code"].nunique()
    for zone, column, n_rows, min_value, *quartiles, max_value in actual:
        values = history.loc[history["zone_code"] == zone, column]
        assert [n_rows, min_value, max_value] == pytest.approx(
            [len(values), values.min(), values.max()]
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_rank(values, estimate, quantile, 0.01)
