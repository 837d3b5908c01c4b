"""Run independent job steps concurrently, so that short steps do not leave the cluster idle."""

import operator
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_STEPS = 4


def map_in_parallel[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    Worker threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently using ``map_in_parallel``."""
    return map_in_parallel(spark, operator.call, steps)
