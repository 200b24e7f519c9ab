"""Regression metrics as aggregates over actuals ``y`` and predictions ``p``. All can be computed in a single pass.

Median absolute error is omitted because no aggregate computes an exact median in bounded memory. It is added by
:func:`loadshape.operators.scoring.score`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadshape.functions.numbers import snap_to_zero


def relative_error(y: Column, p: Column) -> Column:
    """Per-row absolute error divided by the signed ``y``. Negative for exports, and null when ``y`` is 0."""
    return F.try_divide(F.abs(y - p), y)


def bias(y: Column, p: Column) -> Column:
    """Mean error: positive when predictions are too low."""
    return snap_to_zero(F.avg(y - p))


def mape(y: Column, p: Column) -> Column:
    """Mean relative error as a fraction, ignoring rows where it is null."""
    return F.avg(relative_error(y, p))


def mape_skipped(y: Column, p: Column) -> Column:
    """Number of rows excluded from :func:`mape`."""
    return F.count_if(relative_error(y, p).isNull())


def mae(y: Column, p: Column) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(y - p))


def mse(y: Column, p: Column) -> Column:
    """Mean squared error."""
    error = y - p
    return F.avg(error * error)


def msle(y: Column, p: Column) -> Column:
    """Mean squared error of ``ln(1 + value)``, or null if any value is -1 or less."""
    return F.when(F.min(F.least(y, p)) > -1, mse(F.log1p(y), F.log1p(p)))


def _explained_fraction(y: Column, unexplained: Column) -> Column:
    is_constant = F.min(y) == F.max(y)
    return F.when(is_constant, (unexplained == 0).cast("double")).otherwise(
        1 - F.try_divide(unexplained, F.var_pop(y))
    )


def r2(y: Column, p: Column) -> Column:
    """Coefficient of determination, ``1 - MSE / var(y)``. For constant ``y``, 1 if predictions are exact, else 0."""
    return _explained_fraction(y, mse(y, p))


def explained_var(y: Column, p: Column) -> Column:
    """Explained variance score. Like :func:`r2`, but invariant to a constant offset in the predictions."""
    return _explained_fraction(y, F.var_pop(y - p))


def combo_score(y: Column, p: Column) -> Column:
    """Combined score, ``r2 * (1 - mape)``, used to rank models on holdout sets."""
    return r2(y, p) * (1 - mape(y, p))
