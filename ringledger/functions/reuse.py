"""Helpers that avoid rebuilding or re-evaluating column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, transform

Built = TypeVar("Built")


def cache_per_context(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds columns from hashable arguments, per active SparkContext.

    Every operator in an expression requires a JVM call, and that overhead adds up across streaming micro-batches.
    """

    @lru_cache
    def build_cached(context: SparkContext, *args) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Built:
        return build_cached(SparkContext._active_spark_context, *args)

    return wrapper


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row no matter how often it is referenced."""
    return transform(array(value), func)[0]
