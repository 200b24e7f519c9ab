"""Base classes and helpers for load shape models: per-fold fitting, array-based prediction and persistence."""

import io
import uuid
from abc import abstractmethod
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshape.columns import FEATURES, PREDICTION
from loadshape.runtime import shared_view, create_small_df

# Sentinel fold that matches no rows, so holding it out trains on the full dataset.
NO_FOLD = -1


def _with_single_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", F.lit(0))


class FoldEstimator(Estimator):
    """An estimator that can fit the models of all cross-validation folds in the same passes over the data."""

    @abstractmethod
    def fit_without(self, train: DataFrame, folds: Sequence[int]) -> list[Model]:
        """Fit one model for each of ``folds``, holding out the rows with that ``fold``."""

    def fit_folds_and_whole(
        self, train: DataFrame, folds: Sequence[int]
    ) -> list[Model]:
        """Return the :meth:`fit_without` models, then the ``fit`` model. Tree learners fit all in shared passes."""
        return [*self.fit_without(train, folds), self.fit(train)]

    def _fit(self, dataset: DataFrame) -> Model:
        return self.fit_without(shared_view(dataset, _with_single_fold), [NO_FOLD])[0]


class ArrayModel(Model, MLReadable, MLWritable):
    """A fitted model defined by its feature names and a few named NumPy arrays."""

    def __init__(
        self, features: Sequence[str] = FEATURES, **arrays: np.ndarray
    ) -> None:
        super().__init__()
        self.features = tuple(features)
        self.arrays = {name: np.asarray(values) for name, values in arrays.items()}

    @abstractmethod
    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION, self.prediction())

    def write(self) -> MLWriter:
        return _ArrayWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ArrayReader(cls)


class _ArrayWriter(MLWriter):
    def __init__(self, model: ArrayModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, buffer = self.sparkSession, io.BytesIO()
        np.savez(buffer, **self.model.arrays)
        DefaultParamsWriter.saveMetadata(
            self.model, path, spark, {"features": self.model.features}
        )
        create_small_df(spark, [[buffer.getvalue()]], "arrays binary").write.parquet(
            f"{path}/data"
        )


class _ArrayReader(MLReader):
    def __init__(self, model_class: type[ArrayModel]) -> None:
        super().__init__()
        self.model_class = model_class

    def load(self, path: str) -> ArrayModel:
        features = DefaultParamsReader.loadMetadata(path, self.sparkSession)["features"]
        npz_bytes = (
            self.sparkSession.read.schema("arrays binary")
            .parquet(f"{path}/data")
            .first()["arrays"]
        )
        return self.model_class(features, **np.load(io.BytesIO(npz_bytes)))


def save_model(spark: SparkSession, model: Transformer, base_dir: str) -> str:
    """Save a fitted model to a unique path under ``base_dir`` and return the path. Earlier models stay loadable."""
    path = f"{base_dir}/{uuid.uuid4().hex[:12]}"
    model.write().session(spark).save(path)
    return path


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load a saved model of any type."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow double columns as the rows of a matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def predict_in_batches(
    predict_fn: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Apply ``predict_fn`` to Arrow batches, one matrix row per feature. A null or NaN feature yields null."""

    @F.arrow_udf("double")
    def predict_udf(*columns: pa.Array) -> pa.Array:
        x = as_matrix(columns)
        return pa.array(predict_fn(x), mask=np.isnan(x).any(axis=0))

    return predict_udf(*(F.col(name).cast("double") for name in features))
