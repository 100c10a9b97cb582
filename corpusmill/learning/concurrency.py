"""Concurrent execution of independent sequences of Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Limit concurrency because each running fit caches its own copy of the examples.
MAX_THREADS = 4


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to the items concurrently, in the caller's job group and scheduler pool.

    An iterative fit leaves the cluster idle between passes, so concurrent fits improve utilization.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        # Each call gets its own copy of the thread-local properties, since Spark mutates them.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
