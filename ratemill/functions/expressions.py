"""Helpers for building column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, col, transform, when


def column(value: Column | str) -> Column:
    """Accept a column or a column name, like Spark's built-in functions, and return a `Column`."""
    return col(value) if isinstance(value, str) else value


def value_for_currency(currency_code: str, value: Column | str = "rate") -> Column:
    """Return `value` for rows in the given currency, else null. Aggregate it to pivot that currency into a column."""
    return when(col("currency") == currency_code, column(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive `value` once, no matter how often `body` references it."""
    return transform(array(value), body)[0]


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache the expressions that a function builds from column names, per Spark application.

    Building an expression takes hundreds of JVM calls, which would otherwise be repeated for each micro-batch.
    """
    cached_build = cache(lambda application_id, *names: build(*names))

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if kwargs or not all(isinstance(arg, str) for arg in args):
            return build(*args, **kwargs)
        return cached_build(SparkSession.active().sparkContext.applicationId, *args)

    return wrapper
