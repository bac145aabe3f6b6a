"""Caching for Column expressions, since building each subexpression requires a JVM call."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds Columns, keyed by its arguments and the active SparkContext."""
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
