"""Fit individual load shape models. Linear models use all history and report coefficients; others score all splits."""

import datetime as dt
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.columns import (
    FEATURES,
    LABEL,
    PREDICTION,
    SERIES_KEYS,
    SERIES_HALF_HOUR_KEYS,
)
from loadshape.models import mllib
from loadshape.models.ada_boost import AdaBoost
from loadshape.models.comparison import select_split
from loadshape.models.extra_trees import ExtraTrees
from loadshape.models.kernels import KernelRidge, SupportVectorRegression
from loadshape.models.linear import LeastSquares, fit_per_series
from loadshape.models.penalised import BayesianRidge, CrossValidatedLasso, ElasticNet
from loadshape.models.ransac import Ransac
from loadshape.operators.profiling import density_grid
from loadshape.operators.splits import TRAIN
from loadshape.queries.inputs import RUN_DATE, FeedTables
from loadshape.runtime import checkpoint, run_concurrently

SVR_EPSILONS = {"no_band": 0.0, "band": 0.1}


def _fit_and_report(
    estimator: Estimator, spark: SparkSession, tables: str, run_date: dt.date
) -> DataFrame:
    return estimator.fit(FeedTables(spark, tables).training(run_date)).report(spark)


def _fit_and_predict(
    estimator: Estimator, spark: SparkSession, tables: str, run_date: dt.date
) -> DataFrame:
    splits_df = FeedTables(spark, tables).learning_sets(run_date)
    model = estimator.fit(select_split(splits_df, TRAIN))
    return model.transform(splits_df).select(
        *SERIES_HALF_HOUR_KEYS, "tmpc", LABEL, "split", PREDICTION
    )


def fit_linear(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a least-squares model of the load shape and return its coefficients."""
    return _fit_and_report(LeastSquares(), spark, tables, run_date)


def fit_linear_per_series(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a least-squares model per series and report it alongside the global model's error on that series."""
    training_df = checkpoint(
        FeedTables(spark, tables)
        .training(run_date)
        .select(*SERIES_KEYS, *FEATURES, LABEL)
    )
    return fit_per_series(training_df, LeastSquares().fit(training_df))


def fit_elastic_net(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a linear model with combined L1 and L2 regularisation."""
    return _fit_and_report(ElasticNet(), spark, tables, run_date)


def fit_lasso_cv(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a lasso model with a cross-validated penalty. Coefficients are on the standardised scale."""
    report = _fit_and_report(CrossValidatedLasso(), spark, tables, run_date)
    return report.drop("coef").withColumnRenamed("standard_coef", "coef")


def fit_bayesian_ridge(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a Bayesian ridge model, choosing the penalty that maximises the marginal likelihood."""
    return _fit_and_report(BayesianRidge(), spark, tables, run_date)


def fit_linear_svr(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit two outlier-robust linear SVR models, with and without an epsilon-insensitive band."""
    training_df = checkpoint(
        FeedTables(spark, tables).training(run_date).select(*FEATURES, LABEL)
    )

    def fit_variant(variant: str) -> DataFrame:
        model = SupportVectorRegression(
            epsilon=SVR_EPSILONS[variant], tolerance=1e-5
        ).fit(training_df)
        return model.report(spark).select(F.lit(variant).alias("variant"), "*")

    no_band_report, band_report = run_concurrently(
        spark, [partial(fit_variant, variant) for variant in SVR_EPSILONS]
    )
    return no_band_report.union(band_report)


def fit_ransac(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a linear model to the largest RANSAC consensus set, excluding outliers such as outages and spikes."""
    return _fit_and_report(Ransac(), spark, tables, run_date)


def fit_gradient_boosting(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit 100 gradient-boosted trees and return predictions for all splits."""
    return _fit_and_predict(mllib.gradient_boosting(), spark, tables, run_date)


def fit_random_forest(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit a random forest of 100 trees and return predictions for all splits."""
    return _fit_and_predict(mllib.RandomForest(), spark, tables, run_date)


def fit_ada_boost(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit AdaBoost with up to 50 trees and return predictions for all splits."""
    return _fit_and_predict(AdaBoost(), spark, tables, run_date)


def fit_bagging(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit ten bagged trees and return predictions for all splits."""
    return _fit_and_predict(mllib.bagging(), spark, tables, run_date)


def fit_extra_trees(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit 100 extremely randomised trees and return predictions for all splits."""
    return _fit_and_predict(ExtraTrees(), spark, tables, run_date)


def fit_rbf_svr(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit support vector regression with an RBF kernel and return predictions for all splits."""
    return _fit_and_predict(
        SupportVectorRegression("gaussian"), spark, tables, run_date
    )


def fit_poly_svr(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit support vector regression on cubic polynomial features and return predictions for all splits."""
    return _fit_and_predict(
        SupportVectorRegression("polynomial"), spark, tables, run_date
    )


def fit_kernel_ridge(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Fit ridge regression with an RBF kernel and return predictions for all splits."""
    return _fit_and_predict(KernelRidge(), spark, tables, run_date)


def predicted_actual_density(
    spark: SparkSession, tables: str, run_date: dt.date = RUN_DATE
) -> DataFrame:
    """Compute a 2D histogram of gradient boosting predictions against actual load shapes on the train split."""
    train_df = checkpoint(
        select_split(fit_gradient_boosting(spark, tables, run_date), TRAIN).select(
            PREDICTION, LABEL
        )
    )
    grid = density_grid(train_df, PREDICTION, LABEL, bins=20)
    return grid.toDF(
        "pred_bin", "actual_bin", "pred_from", "actual_from", "n_rows", "n_train"
    )
