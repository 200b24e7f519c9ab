"""Tests for model training queries, checking held-out accuracy and consistency between queries."""

import numpy as np
import pandas as pd
import pytest

from loadshape.columns import LABEL, PREDICTION
from loadshape.queries import fitting, training
from tests.support import assert_same_table, r2


@pytest.mark.parametrize(
    ("query", "least_r2", "within_labels"),
    [
        (fitting.fit_gradient_boosting, 0.8, False),
        (fitting.fit_random_forest, 0.8, True),
        (fitting.fit_ada_boost, 0.6, True),
        (fitting.fit_bagging, 0.8, True),
        (fitting.fit_extra_trees, 0.8, True),
        (fitting.fit_rbf_svr, 0.55, False),
        (fitting.fit_poly_svr, 0.55, False),
        (fitting.fit_kernel_ridge, 0.55, False),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_model_predicts_all_rows_and_meets_min_test_r2(
    spark, tables, by_sql, query, least_r2, within_labels
):
    actual = query(spark, tables).toArrow()
    passthrough = actual.drop_columns(["split", PREDICTION])
    assert_same_table(
        passthrough, by_sql("training_table").select(passthrough.column_names)
    )
    pdf = actual.to_pandas()
    train, test = (pdf[pdf["split"] == name] for name in ("train", "test"))
    assert np.isfinite(pdf[PREDICTION]).all()
    assert r2(test[LABEL], test[PREDICTION]) >= least_r2
    if query is fitting.fit_poly_svr:
        train_mae, test_mae = (
            (split[LABEL] - split[PREDICTION]).abs().mean() for split in (train, test)
        )
        assert (
            r2(train[LABEL], train[PREDICTION]) >= least_r2
            and test_mae <= 1.25 * train_mae
        )
    assert (pdf.groupby(passthrough.column_names)[PREDICTION].nunique() == 1).all()
    assert (
        not within_labels
        or pdf[PREDICTION].between(train[LABEL].min(), train[LABEL].max()).all()
    )


def test_predicted_actual_density(spark, tables, by_sql):
    grid = fitting.predicted_actual_density(spark, tables).toPandas()
    assert len(grid) == len(grid.groupby(["pred_bin", "actual_bin"])) == 400
    assert (
        set(grid["n_train"])
        == {grid["n_rows"].sum()}
        == {len(by_sql("training_table")) * 6 // 10}
    )
    covariance = np.cov(grid["pred_bin"], grid["actual_bin"], fweights=grid["n_rows"])
    assert covariance[0, 1] / np.sqrt(covariance.diagonal().prod()) >= 0.85
