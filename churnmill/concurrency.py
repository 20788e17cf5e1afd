"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `action` to each item in a thread pool, so one job's straggler tasks don't leave the cluster idle.

    The threads inherit the caller's job group and tags. Results are returned in the order of `items`;
    the first error is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
