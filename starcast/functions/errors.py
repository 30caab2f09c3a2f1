"""Evaluation metrics comparing predicted and actual ratings. Classes are treated as numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, floor, sqrt


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def prediction_error(
    predicted: Column | str = "predicted", actual: Column | str = "stars"
) -> Column:
    """Return ``predicted - actual`` as a double, so that sums of squares cannot overflow."""
    return _to_column(predicted).cast("double") - _to_column(actual)


def squared_error(
    predicted: Column | str = "predicted", actual: Column | str = "stars"
) -> Column:
    return prediction_error(predicted, actual) * prediction_error(predicted, actual)


def mse(
    predicted: Column | str = "predicted", actual: Column | str = "stars"
) -> Column:
    """Return the mean squared error over rows with both values, or null if there are none."""
    return avg(squared_error(predicted, actual))


def rmse(
    predicted: Column | str = "predicted", actual: Column | str = "stars"
) -> Column:
    return sqrt(mse(predicted, actual))


def round_to_class(predicted: Column | str = "predicted") -> Column:
    """Round a prediction to the nearest integer, rounding halves up."""
    return floor(_to_column(predicted) + 0.5)


def accuracy(
    predicted: Column | str = "predicted", actual: Column | str = "stars"
) -> Column:
    """Return the fraction of rows whose rounded prediction equals the actual class."""
    return avg((round_to_class(predicted) == _to_column(actual)).cast("double"))
