"""Load shape regressors, implemented as ``pyspark.ml`` estimators.

Each estimator reads the plain feature and label columns of a training table, and its model adds ``pred_coeff``.
Training uses MLlib where it provides the algorithm. The remaining estimators use Spark aggregations and collect
only statistics whose size depends on the model, never on the data volume.
"""
