import numpy as np
import pytest
from pyspark.sql import functions as F

from loadshape.models.linear import LeastSquares
from loadshape.operators import intervals
from loadshape.queries.inputs import RUN_DATE, FeedTables
from loadshape.runtime import checkpoint, create_small_df


def test_intervals_scale_with_peak_and_require_residuals_for_the_period(spark):
    held_out = [(1, error / 100, 0.5) for error in range(101)]
    error_bands = intervals.compute_error_bands(
        create_small_df(
            spark, held_out, "sett_period int, dmd_coeff double, pred_coeff double"
        )
    )
    rows = [(1, 0.5, -10.0), (1, 0.5, 10.0), (1, None, 20.0), (2, 0.5, 30.0)]
    intervals_df = intervals.with_prediction_intervals(
        create_small_df(
            spark, rows, "sett_period int, pred_coeff double, dmd_pk double"
        ),
        error_bands,
    )
    actual = np.array(
        intervals_df.orderBy("dmd_pk").select("low_dmd", "high_dmd").collect(), float
    )
    np.testing.assert_allclose(
        actual, [(-9, -1), (1, 9), (np.nan, np.nan), (np.nan, np.nan)]
    )


def test_intervals_achieve_nominal_coverage_on_held_out_days(spark, tables):
    df = checkpoint(FeedTables(spark, tables).training(RUN_DATE))
    train_df, calibration_df, test_df = (
        df.filter(F.pmod(F.hash("series_id", "sett_date"), 3) == k) for k in range(3)
    )
    model = LeastSquares().fit(train_df)
    intervals_df = intervals.with_prediction_intervals(
        model.transform(test_df),
        intervals.compute_error_bands(model.transform(calibration_df)),
    )
    assert (
        0.7
        < intervals_df.selectExpr(
            "avg(int(dmd_coeff * dmd_pk BETWEEN low_dmd AND high_dmd))"
        ).head()[0]
        < 0.9
    )
