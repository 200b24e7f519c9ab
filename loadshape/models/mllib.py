"""MLlib tree ensembles configured as load shape models. Large tables use the histogram-based estimators instead."""

import random
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
    Regressor,
)
from pyspark.sql import DataFrame

from loadshape.columns import FEATURES, LABEL, PREDICTION
from loadshape.functions.periods import MAX_PERIOD
from loadshape.models.binned_boosting import BinnedBoosting
from loadshape.models.binned_forest import BinnedForest
from loadshape.models.trees import FOREST_DEPTH
from loadshape.operators.splits import SEED
from loadshape.runtime import run_concurrently

# Enough split candidates to separate all adjacent periods; MLlib's default of 32 is too few. Pass 366 as
# ``bins`` to also separate every day of the year, at the cost of seven times the statistics per node.
BINS = MAX_PERIOD
TREES_PER_SUBFOREST = 10

# Spark config key limiting the total partitions cached by concurrent fits. Defaults to four per core.
CACHED_PARTITIONS_KEY = "spark.loadshape.cachedPartitions"
# Spark config key and default for the maximum row count at which MLlib's own tree ensembles are used.
MLLIB_ROWS = "spark.loadshape.mllibRows"
DEFAULT_MLLIB_ROWS = 750_000
# Histogram-based trees are complete binary trees, so each level doubles their size.
MAX_BINNED_DEPTH = 15

_cache_condition = threading.Condition()
_cached_partition_counts: list[int] = []


@contextmanager
def reserve_cache_capacity(df: DataFrame) -> Iterator[None]:
    """Block until there is capacity for another fit to cache ``df``. A table that exceeds the limit is fitted alone."""
    spark = df.sparkSession
    n_partitions = df.rdd.getNumPartitions()
    max_partitions = int(
        spark.conf.get(
            CACHED_PARTITIONS_KEY, str(4 * spark.sparkContext.defaultParallelism)
        )
    )
    with _cache_condition:
        _cache_condition.wait_for(
            lambda: not _cached_partition_counts
            or sum(_cached_partition_counts) + n_partitions <= max_partitions
        )
        _cached_partition_counts.append(n_partitions)
    try:
        yield
    finally:
        with _cache_condition:
            _cached_partition_counts.remove(n_partitions)
            _cache_condition.notify_all()


class _CachingPipeline(Pipeline):
    def _fit(self, dataset: DataFrame) -> PipelineModel:
        with reserve_cache_capacity(dataset):
            return super()._fit(dataset)


def build_assembler(features: Sequence[str] = FEATURES) -> VectorAssembler:
    """Build an assembler that combines the unscaled features into MLlib's ``features`` vector. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(features), outputCol="features", handleInvalid="keep"
    )


def build_regressor_pipeline(
    regressor: Regressor, features: Sequence[str] = FEATURES
) -> Pipeline:
    """Wrap any MLlib regressor in a pipeline that accepts a training table, for use in model comparisons."""
    estimator = regressor.copy().setLabelCol(LABEL).setPredictionCol(PREDICTION)
    return _CachingPipeline(stages=[build_assembler(features), estimator])


class TreeEnsemble(Estimator):
    """Delegates to an MLlib or a histogram-based estimator. Both use the same hyperparameters but sample differently.

    MLlib needs no preprocessing, but handles each row and fit separately, which is many times slower on a large table.
    """

    def __init__(
        self,
        mllib_estimator: Estimator,
        binned_estimator: BinnedBoosting | BinnedForest,
    ) -> None:
        super().__init__()
        self.by_row = mllib_estimator
        self.binned = binned_estimator

    def learner_for(self, df: DataFrame) -> Estimator:
        max_mllib_rows = int(
            df.sparkSession.conf.get(MLLIB_ROWS, str(DEFAULT_MLLIB_ROWS))
        )
        return (
            self.binned
            if 0 < self.binned.depth <= MAX_BINNED_DEPTH and df.count() > max_mllib_rows
            else self.by_row
        )

    def _fit(self, dataset: DataFrame) -> Model:
        return self.learner_for(dataset).fit(dataset)


def gradient_boosting(
    trees: int = 100,
    depth: int = 3,
    rate: float = 0.1,
    seed: int = SEED,
    features: Sequence[str] = FEATURES,
    bins: int = BINS,
) -> TreeEnsemble:
    """Build an estimator that boosts shallow trees on squared loss, with at most ``bins`` bins per feature."""
    regressor = GBTRegressor(
        maxIter=trees, maxDepth=depth, stepSize=rate, maxBins=bins, seed=seed
    )
    return TreeEnsemble(
        build_regressor_pipeline(regressor, features),
        BinnedBoosting(trees, depth, rate, seed, features, bins),
    )


class RandomForest(TreeEnsemble):
    """Averages trees that are trained on separate bootstrap samples and consider every feature at every split.

    Each feature is discretised into at most ``bins`` bins.
    """

    def __init__(
        self,
        trees: int = 100,
        depth: int = FOREST_DEPTH,
        seed: int = SEED,
        features: Sequence[str] = FEATURES,
        bins: int = BINS,
    ) -> None:
        super().__init__(
            _ParallelSubforests(trees, depth, seed, features, bins),
            BinnedForest(trees, depth, seed, features, bins),
        )
        self.trees = trees
        self.depth = depth
        self.seed = seed
        self.features = features
        self.bins = bins


class _ParallelSubforests(Estimator):
    """An MLlib random forest trained as independent subforests in parallel.

    MLlib needs many passes per level for a large, deep forest, and holds the entire forest in every task.
    """

    def __init__(
        self, trees: int, depth: int, seed: int, features: Sequence[str], bins: int
    ) -> None:
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.seed = seed
        self.features = features
        self.bins = bins

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        tree_counts = [
            min(TREES_PER_SUBFOREST, self.trees - start)
            for start in range(0, self.trees, TREES_PER_SUBFOREST)
        ]
        assembler = build_assembler(self.features)
        assembled_df = assembler.transform(dataset)
        fit_fns = [
            partial(self._grow_grove, assembled_df, index, n_trees)
            for index, n_trees in enumerate(tree_counts)
        ]
        subforests = run_concurrently(dataset.sparkSession, fit_fns)
        temp_cols = ", ".join(
            ["features", *(subforest.getPredictionCol() for subforest in subforests)]
        )
        weighted_sum_sql = " + ".join(
            f"{n_trees} * {subforest.getPredictionCol()}"
            for n_trees, subforest in zip(tree_counts, subforests)
        )
        mean_sql = f"SELECT * EXCEPT ({temp_cols}), ({weighted_sum_sql}) / {self.trees} AS {PREDICTION} FROM __THIS__"
        return PipelineModel(
            [assembler, *subforests, SQLTransformer(statement=mean_sql)]
        )

    def _grow_grove(
        self, assembled_df: DataFrame, index: int, n_trees: int
    ) -> RandomForestRegressionModel:
        subforest = RandomForestRegressor(
            labelCol=LABEL,
            predictionCol=f"grove_{index}",
            numTrees=n_trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            featureSubsetStrategy="all",
            seed=random.Random(f"{self.seed}/{index}").getrandbits(62),
        )
        with reserve_cache_capacity(assembled_df):
            return subforest.fit(assembled_df)


def bagging(
    trees: int = 10,
    depth: int = FOREST_DEPTH,
    seed: int = SEED + 1,
    features: Sequence[str] = FEATURES,
    bins: int = BINS,
) -> RandomForest:
    """Build a bagged-trees estimator: a small random forest with a different default seed for its bootstrap samples."""
    return RandomForest(trees, depth, seed, features, bins)
