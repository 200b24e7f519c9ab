"""Fit candidate models, cross-validate them and score them on the hold-out sets."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.columns import FEATURES, HALF_HOUR_KEYS, LABEL, PREDICTION
from loadshape.functions.periods import period_start
from loadshape.models.ada_boost import AdaBoost
from loadshape.models.base import FoldEstimator
from loadshape.models.extra_trees import ExtraTrees
from loadshape.models.kernels import SupportVectorRegression
from loadshape.models.linear import LeastSquares
from loadshape.models.mllib import (
    RandomForest,
    TreeEnsemble,
    bagging,
    gradient_boosting,
)
from loadshape.models.neighbours import NearestNeighbours
from loadshape.models.penalised import BayesianRidge, CrossValidatedLasso, ElasticNet
from loadshape.models.ransac import Ransac
from loadshape.operators import splits
from loadshape.operators.scoring import METRICS, Metric, score
from loadshape.runtime import (
    cached_on_disk,
    checkpoint,
    run_concurrently,
    get_or_compute,
    new_scratch_path,
    materialize,
)

HOLDOUT_METRICS = ("mape", "mape_skipped", "r2", "mae", "mse", "msle", "medae", "combo")


class Scorer(NamedTuple):
    metric: Metric
    higher_is_better: bool = False


CV_METRICS = {
    "MAE": Scorer(METRICS["mae"]),
    "MSE": Scorer(METRICS["mse"]),
    "R2": Scorer(METRICS["r2"], higher_is_better=True),
    "Explained Var": Scorer(METRICS["explained_var"], higher_is_better=True),
    "MSLogE": Scorer(METRICS["msle"]),
    "MedAE": Scorer(METRICS["medae"]),
}

# The six models in the daily comparison, in tie-breaking order.
STANDARD_MODELS = (
    "LR",
    "GradBoostRegr",
    "RandForestRegr",
    "AdaBoostRegr",
    "BaggingRegr",
    "ExtraTreesRegr",
)


def standard_models(trees: int | None = None) -> dict[str, Estimator]:
    """Build the ``STANDARD_MODELS`` estimators. If set, ``trees`` overrides the default size of every ensemble."""
    overrides = {} if trees is None else {"trees": trees}
    ensembles = (
        factory(**overrides)
        for factory in (gradient_boosting, RandomForest, AdaBoost, bagging, ExtraTrees)
    )
    return dict(zip(STANDARD_MODELS, [LeastSquares(), *ensembles], strict=True))


def all_models(trees: int | None = None) -> dict[str, Estimator]:
    """Build the standard estimators, followed by the nine optional candidates."""
    return standard_models(trees) | {
        "BR": BayesianRidge(),
        "LassoLarsCV": CrossValidatedLasso(),
        "LinearSVR": SupportVectorRegression(epsilon=0.0, tolerance=1e-5),
        "SVR-linear": SupportVectorRegression(tolerance=1e-5),
        "SVR-rbf": SupportVectorRegression("gaussian"),
        "SVR-poly": SupportVectorRegression("polynomial"),
        "KNeighborsRegr": NearestNeighbours(),
        "ElasticNet": ElasticNet(),
        "RANSACRegr": Ransac(),
    }


def learning_sets(
    df: DataFrame, settings: splits.SplitSettings = splits.SplitSettings()
) -> DataFrame:
    """Split a training table and checkpoint it for repeated scans.

    The layout depends only on the data. It mixes all series evenly and makes MLlib's position-based bootstrap
    sampling reproducible across runs. Sorting similar rows together speeds up tree training slightly.
    """
    split_df = splits.split(df, settings, for_learning=True)
    return checkpoint(split_df.sortWithinPartitions(*FEATURES, "shuffle_rank"))


def split_by_date(
    df: DataFrame, settings: splits.SplitSettings = splits.SplitSettings()
) -> DataFrame:
    """Like :func:`learning_sets`, but each date belongs to a single split and no folds are assigned."""
    split_df = splits.assign_splits_by_date(checkpoint(df), settings)
    return checkpoint_training_rows(split_df, settings)


def checkpoint_training_rows(
    df: DataFrame, settings: splits.SplitSettings = splits.SplitSettings()
) -> DataFrame:
    """Checkpoint ``df`` for repeated scans, in a deterministic layout that depends only on the data.

    Large tables are also sorted within partitions, because trees train faster when similar rows are adjacent.
    """
    shuffled_df, n_rows = splits.shuffle(
        df, settings.seed, settings.rows_per_task, for_learning=True
    )
    is_large = n_rows > splits.LEARNING_WAVE * settings.rows_per_task
    return checkpoint(
        shuffled_df.sortWithinPartitions(*FEATURES, "shuffle_rank")
        if is_large
        else shuffled_df
    )


def select_split(split_df: DataFrame, name: str) -> DataFrame:
    """Filter to one of the three splits by name."""
    return split_df.filter(F.col("split") == name)


class _SharedFitEstimator(FoldEstimator):
    """Proxy for an estimator on one cached training set. The first request for any model fits and caches them all."""

    def __init__(
        self, estimator: FoldEstimator, train: DataFrame, n_folds: int
    ) -> None:
        super().__init__()
        self._models = partial(
            get_or_compute,
            train,
            self,
            partial(estimator.fit_folds_and_whole, train, range(n_folds)),
        )

    def fit_without(self, train: DataFrame, folds: Sequence[int]) -> list[Model]:
        models = self._models()
        return [models[fold] for fold in folds]

    def _fit(self, dataset: DataFrame) -> Model:
        return self._models()[-1]


@contextmanager
def share_training_passes(
    split_df: DataFrame, estimators: Mapping[str, Estimator], n_folds: int
) -> Iterator[dict[str, Estimator]]:
    """Wrap ``estimators`` so :func:`cross_validate` and :func:`fit_models` share training passes over ``split_df``."""
    with cached_on_disk(select_split(split_df, splits.TRAIN)) as train:
        learners = _resolve_learners(estimators, train).items()
        yield {
            name: (
                _SharedFitEstimator(e, train, n_folds)
                if isinstance(e, FoldEstimator)
                else e
            )
            for name, e in learners
        }


def _resolve_learners(
    estimators: Mapping[str, Estimator], df: DataFrame
) -> dict[str, Estimator]:
    return {
        name: e.learner_for(df) if isinstance(e, TreeEnsemble) else e
        for name, e in estimators.items()
    }


def fit_models(
    split_df: DataFrame, estimators: Mapping[str, Estimator]
) -> dict[str, Transformer]:
    """Fit each estimator on the training split."""
    return fit_all(select_split(split_df, splits.TRAIN), estimators)


def fit_all(
    df: DataFrame, estimators: Mapping[str, Estimator]
) -> dict[str, Transformer]:
    """Fit each estimator on all rows of ``df``."""
    with cached_on_disk(df) as cached_df:
        jobs = [partial(estimator.fit, cached_df) for estimator in estimators.values()]
        return dict(zip(estimators, run_concurrently(df.sparkSession, jobs)))


def predict_all(df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Return one row per input row and ``model`` with its ``pred_coeff``, using a single scan."""
    wide_df, structs = df, []
    for index, (name, model) in enumerate(models.items()):
        wide_df = model.transform(wide_df).select(
            *wide_df.columns, F.col(PREDICTION).alias(f"prediction_{index}")
        )
        structs.append(
            F.struct(
                F.lit(name).alias("model"),
                F.col(f"prediction_{index}").alias(PREDICTION),
            )
        )
    return wide_df.select(*df.columns, F.inline(F.array(structs)))


def materialize_by_fold(train: DataFrame) -> DataFrame:
    """Materialize ``train`` as Parquet partitioned by fold, so per-fold prediction can prune partitions and columns."""
    path = new_scratch_path(train.sparkSession, "folds")
    train.write.partitionBy("fold").parquet(path)
    return train.sparkSession.read.schema(train.schema).parquet(path)


def _predict_folds(
    name: str,
    estimator: Estimator,
    train: DataFrame,
    folds_df: DataFrame,
    folds: Sequence[int],
) -> str:
    """Write out-of-fold predictions for ``folds`` and return their path, so the models can be released."""
    if isinstance(estimator, FoldEstimator):
        models = estimator.fit_without(train, folds)
    else:
        models = [
            estimator.copy().fit(train.filter(F.col("fold") != fold)) for fold in folds
        ]
    pred_dfs = [
        model.transform(folds_df.filter(F.col("fold") == fold))
        for fold, model in zip(folds, models)
    ]
    path = new_scratch_path(train.sparkSession, "fold-predictions")
    reduce(DataFrame.union, pred_dfs).select(
        F.lit(name).alias("model"), "fold", LABEL, PREDICTION
    ).write.parquet(path)
    return path


def cross_validate(
    split_df: DataFrame,
    estimators: Mapping[str, Estimator],
    metrics: Mapping[str, Scorer] = CV_METRICS,
) -> DataFrame:
    """Return one row per ``model``, ``metric`` and ``fold`` of the training split, fitting once per model and fold.

    ``value`` is the raw metric. ``score`` is signed so that higher is always better. ``split_df`` is read twice, so
    pass a checkpointed table, such as the output of :func:`learning_sets`.
    """
    train = select_split(split_df, splits.TRAIN)
    folds_df = materialize_by_fold(train)
    folds = sorted(row["fold"] for row in folds_df.select("fold").distinct().collect())
    estimators = _resolve_learners(estimators, folds_df)
    batched_fits = [
        (name, folds)
        for name, estimator in estimators.items()
        if isinstance(estimator, FoldEstimator)
    ]
    per_fold_fits = [
        (name, [fold])
        for fold in folds
        for name in estimators
        if not isinstance(estimators[name], FoldEstimator)
    ]
    with cached_on_disk(train) as cached_df:
        jobs = [
            partial(
                _predict_folds, name, estimators[name], cached_df, folds_df, job_folds
            )
            for name, job_folds in batched_fits + per_fold_fits
        ]
        predictions_df = split_df.sparkSession.read.parquet(
            *run_concurrently(split_df.sparkSession, jobs)
        )

    metric_columns = {
        f"metric_{index}": scorer.metric
        for index, scorer in enumerate(metrics.values())
    }
    structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(column).cast("double").alias("value"),
            (F.col(column) * (1.0 if scorer.higher_is_better else -1.0)).alias("score"),
        )
        for column, (name, scorer) in zip(metric_columns, metrics.items())
    ]
    scores_df = score(
        predictions_df, ["model", "fold"], metric_columns, LABEL, PREDICTION
    ).select("*", F.inline(F.array(structs)))
    return scores_df.select("model", "metric", "fold", "n_rows", "value", "score")


def holdout_scores(split_df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Return one row per ``split`` and ``model`` with all hold-out metrics."""
    predictions_df = materialize(
        predict_all(split_df, models).select("split", "model", LABEL, PREDICTION),
        "holdout-predictions",
    )
    return score(predictions_df, ["split", "model"], HOLDOUT_METRICS, LABEL, PREDICTION)


def prediction_time_series(
    split_df: DataFrame, name: str, model: Transformer
) -> DataFrame:
    """Return the mean test label and prediction for each historical half-hour, or null if it has no test rows."""
    predictions_df = model.transform(select_split(split_df, splits.TEST)).select(
        *HALF_HOUR_KEYS, LABEL, PREDICTION
    )
    non_test_df = split_df.filter(F.col("split") != splits.TEST).select(*HALF_HOUR_KEYS)
    return (
        predictions_df.unionByName(non_test_df, allowMissingColumns=True)
        .groupBy(*HALF_HOUR_KEYS)
        .agg(
            period_start(*map(F.col, HALF_HOUR_KEYS)).alias("start_at"),
            F.count("*").alias("n_rows"),
            F.count(LABEL).alias("n_test"),
            F.lit(name).alias("model"),
            F.avg(LABEL).alias("actual_coeff"),
            F.avg(PREDICTION).alias(PREDICTION),
        )
    )
