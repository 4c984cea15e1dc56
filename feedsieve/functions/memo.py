"""Memoization for column expressions, which take several JVM calls per node to build."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def memoize_per_context(func: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the results of ``func``, keyed by its arguments and the active SparkContext."""

    @lru_cache(maxsize=32)
    def cached_call(_context: SparkContext, *args) -> Built:
        return func(*args)

    @wraps(func)
    def wrapper(*args) -> Built:
        return cached_call(SparkContext.getOrCreate(), *args)

    return wrapper
